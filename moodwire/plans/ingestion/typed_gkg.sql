SELECT file_name, document_identifier, gkg_date, source_common_name, themes
FROM $gkg_records
