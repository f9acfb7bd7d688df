-- Vertices, edges and dangling vertices of the link graph.
WITH v AS (SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges)
SELECT (SELECT count(*) FROM v) AS vertices, (SELECT count(*) FROM link_edges) AS edges,
       (SELECT count(*) FROM v WHERE id NOT IN (SELECT src FROM link_edges)) AS dangling
