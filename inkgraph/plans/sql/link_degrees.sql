-- In- and out-degree of every page.
WITH v AS (SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges)
SELECT id,
       (SELECT count(*) FROM link_edges e WHERE e.src = v.id) AS out_degree,
       (SELECT count(*) FROM link_edges e WHERE e.dst = v.id) AS in_degree
FROM v
