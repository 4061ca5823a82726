WITH lists AS (
    SELECT texts[1] AS record_id, texts[5] AS document_identifier,
           unnest(['theme', 'location', 'person', 'organization']) AS entity_kind,
           unnest([texts[9], texts[11], texts[13], texts[15]]) AS list
    FROM (SELECT string_split(raw_line, chr(9)) AS texts FROM gkg_lines GROUP BY raw_line)
), parts AS (
    SELECT record_id, document_identifier, entity_kind, trim(written, ' ') AS piece,
           if(entity_kind = 'location', string_split(piece, '#'), NULL) AS items,
           regexp_extract(piece, '(?s)(.*),([^,]*)', ['head', 'tail']) AS halves,
           trim(CASE entity_kind
               WHEN 'location' THEN items[2]
               WHEN 'theme' THEN regexp_replace(
                   replace(replace(halves['head'], 'TAX_', ''), 'WB_', ''), '[0-9]+|_', ' ', 'g'
               )
               ELSE halves['head']
           END, ' ') AS name,
           if(entity_kind = 'location', items[9], halves['tail']) AS offset_text,
           if(regexp_full_match(offset_text, ' *[+-]?[0-9]+ *'), try_cast(offset_text AS INT), NULL)
               AS place,
           [
               CASE
                   WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                       AND isfinite(try_cast(x AS FLOAT))
                   THEN try_cast(x AS FLOAT)
               END
               FOR x IN items[6:7]
           ] AS degrees,
           CASE
               WHEN NOT coalesce(len(items) = 9, contains(piece, ',')) THEN 'malformed'
               WHEN name = '' THEN 'no_name'
               WHEN place IS NULL THEN 'bad_offset'
               ELSE 'loaded'
           END AS status
    FROM (SELECT *, unnest(string_split(list, ';')) AS written FROM lists)
    WHERE piece <> ''
)
SELECT record_id, document_identifier, entity_kind, name AS entity_name, place AS char_offset,
       items[3] AS country_code, degrees[1] AS latitude, degrees[2] AS longitude, status
FROM parts WHERE status = 'loaded'
UNION ALL BY NAME
SELECT record_id, document_identifier, entity_kind, piece AS entity_name, status
FROM parts WHERE status <> 'loaded'
