-- Weakly connected components of the road graph, labelled by their smallest vertex.
WITH RECURSIVE
v AS (SELECT src AS id FROM road_edges UNION SELECT dst FROM road_edges),
und AS (SELECT src AS a, dst AS b FROM road_edges UNION SELECT dst, src FROM road_edges UNION SELECT id, id FROM v),
l(r, id, label) AS (
    SELECT 0, id, id FROM v
    UNION ALL
    SELECT r + 1, b, min(label) FROM l JOIN und ON id = a WHERE r < 400 GROUP BY r, b
)
SELECT id, label AS component FROM l WHERE r = 400
