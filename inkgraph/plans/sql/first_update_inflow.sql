-- Incoming rank of every page in the first PageRank update.
WITH v AS (SELECT src AS id FROM link_edges UNION SELECT dst FROM link_edges),
outd AS (SELECT src, count(*) AS k FROM link_edges GROUP BY src),
c AS (SELECT e.dst AS id, sum((1.0 / (SELECT count(*) FROM v)) / outd.k) AS inflow
      FROM link_edges e JOIN outd USING (src) GROUP BY e.dst)
SELECT v.id, coalesce(c.inflow, 0.0) AS inflow FROM v LEFT JOIN c USING (id)
