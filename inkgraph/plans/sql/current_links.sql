-- Current links after applying the change stream to the crawl snapshot.
WITH ev AS (
    SELECT src, dst, lower(trim(op)) AS op, event_time, event_id FROM link_events
    WHERE lower(trim(op)) IN ('add', 'remove')
),
d AS (
    SELECT src, dst, op FROM (
        SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) AS rn FROM ev) t
    WHERE rn = 1
),
cur AS (
    SELECT src, dst FROM (SELECT DISTINCT src, dst FROM link_edges) s
    WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.src = s.src AND d.dst = s.dst)
    UNION
    SELECT src, dst FROM d WHERE op = 'add'
)
SELECT src, dst FROM cur
