-- Rank each link row carries in the first PageRank update.
WITH v AS (SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges),
outd AS (SELECT src, count(*) AS k FROM link_edges GROUP BY src)
SELECT e.src, e.dst, (1.0 / (SELECT count(*) FROM v)) / outd.k AS contribution
FROM link_edges e JOIN outd USING (src)
