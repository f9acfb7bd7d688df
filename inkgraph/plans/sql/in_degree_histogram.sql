-- Number of pages with each in-degree.
WITH v AS (SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges),
ind AS (SELECT dst AS id, count(*) AS k FROM link_edges GROUP BY dst)
SELECT coalesce(ind.k, 0) AS in_degree, count(*) AS vertices FROM v LEFT JOIN ind USING (id) GROUP BY 1
