-- Per-document lines, whitespace tokens, letter words and longest token.
WITH cur AS (
    SELECT doc_id, line_no, text, ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, line_no ORDER BY ingested_at DESC) AS rn
        FROM corpus_lines) t
    WHERE rn = 1
),
per_line AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+') AS ts,
           len(regexp_extract_all(coalesce(text, ''), '[A-Za-z]+')) AS nw
    FROM cur
),
lens AS (
    SELECT doc_id, len(ts) AS nt, nw,
           list_max(list_transform(ts, lambda token: CAST(length(token) + length(regexp_replace(token, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER))) AS mx
    FROM per_line
)
SELECT doc_id, count(*) AS n_lines, CAST(sum(nt) AS BIGINT) AS n_tokens, CAST(sum(nw) AS BIGINT) AS n_words,
       CAST(max(mx) AS INTEGER) AS max_word_length
FROM lens GROUP BY doc_id
