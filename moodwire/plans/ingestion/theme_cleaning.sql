SELECT document_identifier, texts[8] AS theme_codes, themes
FROM $gkg_records
