-- Every acronym with the phrase whose initials most often spell it in documents that hold it.
WITH cur AS (
    SELECT doc_id, line_no, text FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, line_no ORDER BY ingested_at DESC) AS rn
        FROM corpus_lines) t
    WHERE rn = 1
),
docs AS (
    SELECT doc_id, flatten(list(regexp_extract_all(coalesce(text, ''), '[A-Za-z]+') ORDER BY line_no)) AS ws
    FROM cur GROUP BY doc_id
),
initials AS (
    SELECT doc_id, ws, lower(array_to_string(list_transform(ws, lambda w: w[1]), '')) AS spelled FROM docs
),
held AS (
    SELECT doc_id, acronym, count(*) AS uses
    FROM (SELECT doc_id, unnest(ws) AS acronym FROM docs) t
    WHERE regexp_full_match(acronym, '[A-Z]{2,}') GROUP BY ALL
),
runs AS (
    SELECT acronym, ws, unnest(list_filter(range(1, len(ws) - len(acronym) + 2),
           lambda i: substring(spelled, i, len(acronym)) = lower(acronym))) AS start
    FROM held JOIN initials USING (doc_id)
),
counts AS (
    SELECT acronym, lower(array_to_string(ws[start:start + len(acronym) - 1], ' ')) AS phrase, count(*) AS n
    FROM runs GROUP BY ALL
),
best AS (
    SELECT *, count(*) OVER (PARTITION BY acronym) AS phrases,
           row_number() OVER (PARTITION BY acronym ORDER BY n DESC, phrase COLLATE C) AS rn
    FROM counts
)
SELECT acronym, CAST(sum(uses) AS BIGINT) AS uses, coalesce(any_value(phrases), 0) AS phrases,
       any_value(phrase) AS phrase, coalesce(any_value(n), 0) AS phrase_cnt
FROM held LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (acronym)
GROUP BY acronym
