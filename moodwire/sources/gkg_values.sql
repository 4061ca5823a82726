-- The table `lines` read as article lines.
SELECT
    *,
    texts[5] AS document_identifier,
    stamps[2]::DATE AS gkg_date,
    texts[4] AS source_common_name,
    replace(
        regexp_replace(replace(replace(texts[8], 'TAX_', ''), 'WB_', ''), '[0-9]+', ' ', 'g'),
        '_',
        ' '
    ) AS themes
FROM $field_values
