-- Shortest-path result lines id<TAB>distance parent from vertex 0.
WITH RECURSIVE
e AS (SELECT src, dst, weight AS cost FROM road_edges WHERE weight IS NOT NULL),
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
SELECT id, CAST(id AS VARCHAR) || chr(9) || CAST(distance AS VARCHAR) || ' ' || coalesce(CAST(parent AS VARCHAR), 'nil') AS line FROM paths
