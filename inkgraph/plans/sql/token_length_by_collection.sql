-- Whitespace-token length histogram per normalised collection.
WITH cur AS (
    SELECT doc_id, line_no, text, ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, line_no ORDER BY ingested_at DESC) AS rn
        FROM corpus_lines) t
    WHERE rn = 1
),
toks AS (
    SELECT doc_id, line_no, generate_subscripts(ts, 1) AS k, unnest(ts) AS token
    FROM (SELECT doc_id, line_no, regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+') AS ts FROM cur) t
)
SELECT lower(trim(f.collection)) AS collection, CAST(length(token) + length(regexp_replace(token, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS word_length, count(*) AS cnt
FROM toks LEFT JOIN corpus_files f USING (doc_id) GROUP BY 1, 2
