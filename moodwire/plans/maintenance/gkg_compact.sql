SELECT *, count(*) OVER article AS n_rows, count(DISTINCT crawl) OVER article AS n_versions
FROM gkg crawl
WHERE document_identifier <> ''
WINDOW article AS (PARTITION BY document_identifier)
QUALIFY 1 = row_number() OVER (
    PARTITION BY document_identifier
    ORDER BY gkg_date DESC NULLS LAST, themes DESC NULLS LAST, source_common_name DESC NULLS LAST
)
