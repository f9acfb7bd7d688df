-- Latest version of every corpus line.
WITH cur AS (
    SELECT doc_id, line_no, text, ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, line_no ORDER BY ingested_at DESC) AS rn
        FROM corpus_lines) t
    WHERE rn = 1
)
SELECT doc_id, line_no, text, ingested_at FROM cur
