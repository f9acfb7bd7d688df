-- Rank held by pages without out-links after iterations 1 to 9.
WITH RECURSIVE
e AS (SELECT src, dst FROM link_edges),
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
SELECT CAST(i AS INTEGER) AS iteration, sum(rank) AS mass FROM p WHERE i <= 9 AND id NOT IN (SELECT src FROM e) GROUP BY i
