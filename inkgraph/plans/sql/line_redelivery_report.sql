-- Redelivered, revised and late lines per document.
WITH d AS (
    SELECT doc_id, line_no, text, ingested_at, count(*) AS c FROM corpus_lines GROUP BY ALL
),
per_line AS (
    SELECT doc_id, line_no, sum(c) AS rows, count(*) AS versions, max(ingested_at) AS current_at,
           min(ingested_at) AS first_at
    FROM d GROUP BY doc_id, line_no
),
firsts AS (SELECT doc_id, min(first_at) AS doc_first FROM per_line GROUP BY doc_id)
SELECT doc_id, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS copies,
       CAST(sum(versions) - count(*) AS BIGINT) AS revised,
       CAST(count(*) FILTER (WHERE current_at > doc_first + INTERVAL 1 HOUR) AS BIGINT) AS late_lines
FROM per_line JOIN firsts USING (doc_id) GROUP BY doc_id
