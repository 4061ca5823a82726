WITH checked AS (
    -- The CRC-32 of the id's digits, bit by bit.
    SELECT *, xor(4294967295, list_reduce(
        [4294967295] || flatten([
            [ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')
        ]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, 3988292384 * (xor(crc, byte) & 1))
    )) AS checksum
    FROM $document_words
), tokens AS (
    SELECT doc_id, checksum % 7 = 2 AS held_out,
           unnest(['start of text'] || lowered_words) AS history,
           unnest(lowered_words || ['end of text']) AS token
    FROM checked
), counted AS (
    SELECT doc_id, held_out,
           count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS n_token,
           count(*) FILTER (NOT held_out) OVER (PARTITION BY history) AS n_history,
           count(*) FILTER (NOT held_out) OVER (PARTITION BY history, token) AS n_pair,
           count(*) FILTER (NOT held_out) OVER () AS train_tokens,
           (SELECT count(DISTINCT token) FROM tokens WHERE NOT held_out) AS n_types
    FROM tokens
), weighed AS (
    SELECT *, (n_token + 1) / (train_tokens + n_types + 1) AS unigram,
           10 * pow(greatest(n_history, 1), 0.7) AS mass
    FROM counted
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (n_token > 0) AS n_known,
       train_tokens, sum(log10(unigram)) AS base_score,
       sum(log10((n_pair + mass * unigram) / (n_history + mass))) AS score
FROM weighed
GROUP BY ALL
