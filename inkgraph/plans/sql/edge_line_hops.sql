-- Breadth-first hop counts from stop 0 over raw edge lines.
WITH RECURSIVE
e AS (SELECT CAST(fs[1] AS BIGINT) AS src, CAST(fs[2] AS BIGINT) AS dst, CAST(1 AS BIGINT) AS cost FROM (SELECT regexp_extract_all(coalesce(line, ''), '[^ \t\r\f]+') AS fs FROM edge_lines) f WHERE len(fs) >= 2 AND regexp_full_match(fs[1], '[+-]?[0-9]+') AND regexp_full_match(fs[2], '[+-]?[0-9]+') AND try_cast(fs[1] AS BIGINT) IS NOT NULL AND try_cast(fs[2] AS BIGINT) IS NOT NULL),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
moves AS (SELECT src, dst, cost, 1 AS step FROM e UNION ALL SELECT id, id, 0, 0 FROM v),
s(r, id, distance, hops, parent) AS (
    SELECT 0, id, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(NULL AS BIGINT) FROM v WHERE id = 0
    UNION ALL
    SELECT r + 1, dst, b.d, b.h, b.p FROM (
        SELECT r, dst, min({'d': distance + cost, 'h': hops + step,
                            'p': CASE step WHEN 0 THEN parent ELSE id END}) AS b
        FROM s JOIN moves ON id = src WHERE r < 300 GROUP BY r, dst) t
),
paths AS (SELECT id, distance, hops, parent FROM s WHERE r = 300)
SELECT id, distance, parent FROM paths
