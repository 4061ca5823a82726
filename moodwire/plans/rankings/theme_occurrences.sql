SELECT document_identifier, gkg_date, source_common_name, trim(piece, ' ') AS theme
FROM (SELECT *, unnest(string_split(themes, ';')) AS piece FROM gkg)
WHERE trim(piece, ' ') <> ''
