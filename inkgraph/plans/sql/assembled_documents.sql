-- Whole documents from current lines, with path and collection.
WITH cur AS (
    SELECT doc_id, line_no, text, ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, line_no ORDER BY ingested_at DESC) AS rn
        FROM corpus_lines) t
    WHERE rn = 1
),
docs AS (
    SELECT doc_id, string_agg(coalesce(text, ''), chr(10) ORDER BY line_no) AS text, count(*) AS n_lines
    FROM cur GROUP BY doc_id
)
SELECT coalesce(f.doc_id, d.doc_id) AS doc_id, f.path, f.collection, coalesce(d.text, '') AS text,
       CAST(coalesce(d.n_lines, 0) AS BIGINT) AS n_lines
FROM corpus_files f FULL OUTER JOIN docs d ON f.doc_id = d.doc_id
