-- PageRank of the current links, each link once.
WITH RECURSIVE
e AS (WITH ev AS (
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
) SELECT src, dst FROM cur),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM v),
outd AS (SELECT src, count(*) AS k FROM e GROUP BY src),
moves AS (SELECT e.src, e.dst, 1.0 / outd.k AS share FROM e JOIN outd USING (src)
          UNION ALL SELECT id, id, 0.0 FROM v),
tele AS (SELECT id, 1 / n AS t FROM v, n),
p(i, id, rank) AS (
    SELECT 1, id, t FROM tele
    UNION ALL
    SELECT i + 1, x.dst, 0.15 * tele.t + 0.85 * ((1 - sum(x.inflow) OVER (PARTITION BY x.i)) * tele.t + x.inflow)
    FROM (SELECT i, dst, sum(rank * share) AS inflow FROM p JOIN moves ON id = src WHERE i < 10 GROUP BY i, dst) x
    JOIN tele ON tele.id = x.dst
)
SELECT id, rank FROM p WHERE i = 10
