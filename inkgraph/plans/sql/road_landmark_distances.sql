-- Weighted distances from each hub landmark to every road vertex it reaches.
WITH RECURSIVE
e AS (SELECT src, dst, weight AS cost FROM road_edges WHERE weight IS NOT NULL),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
moves AS (SELECT src, dst, cost FROM e UNION ALL SELECT id, id, 0 FROM v),
s(r, landmark, id, distance) AS (
    SELECT 0, id, id, CAST(0 AS BIGINT) FROM v WHERE id IN (0, -1, -2, 5, 11, 23, 47, 95)
    UNION ALL
    SELECT r + 1, landmark, dst, min(distance + cost)
    FROM s JOIN moves ON id = src WHERE r < 300 GROUP BY r, landmark, dst
)
SELECT landmark, id, distance FROM s WHERE r = 300
