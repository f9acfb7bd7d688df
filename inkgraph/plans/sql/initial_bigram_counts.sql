-- Counts of initial bigrams, running across line breaks within a document.
WITH cur AS (
    SELECT doc_id, line_no, text, ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, line_no ORDER BY ingested_at DESC) AS rn
        FROM corpus_lines) t
    WHERE rn = 1
),
words AS (
    SELECT doc_id, line_no, generate_subscripts(ws, 1) AS k, unnest(ws) AS word
    FROM (SELECT doc_id, line_no, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+') AS ws FROM cur) t
),
seq AS (
    SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY line_no, k) - 1 AS pos, word, left(word, 1) AS ini
    FROM words
),
grams AS (
    SELECT doc_id, pos, ini || ' ' || lead(ini, 1) OVER (PARTITION BY doc_id ORDER BY pos) AS ngram FROM seq
)
SELECT ngram, count(*) AS cnt FROM grams WHERE ngram IS NOT NULL GROUP BY 1
