WITH split AS (
    SELECT doc_id, words FROM $document_words
), repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(len(words) - 19)) AS place,
               unnest([array_to_string(words[i + 1 : i + 20], ' ')
                       FOR i IN range(len(words) - 19)]) AS passage
        FROM split
    )
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeated)
    USING (doc_id, place)
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
