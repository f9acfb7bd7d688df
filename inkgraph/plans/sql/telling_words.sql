-- The ten words of each document with the highest count times log inverse document frequency.
WITH cur AS (
    SELECT doc_id, line_no, text FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, line_no ORDER BY ingested_at DESC) AS rn
        FROM corpus_lines) t
    WHERE rn = 1
),
words AS (SELECT doc_id, lower(unnest(regexp_extract_all(coalesce(text, ''), '[A-Za-z]+'))) AS word FROM cur),
counts AS (SELECT doc_id, word, count(*) AS cnt FROM words GROUP BY ALL),
scored AS (
    SELECT *, cnt * ln((SELECT count(DISTINCT doc_id) FROM counts) / df) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM counts) t
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, word COLLATE C) AS INTEGER) AS position
    FROM scored
)
SELECT doc_id, position, word, cnt, df, score FROM ranked WHERE position <= 10
