-- One-row data-quality summary of the road edge table.
WITH v AS (SELECT src AS id FROM road_edges UNION SELECT dst FROM road_edges),
pairs AS (SELECT src, dst, count(*) AS c FROM road_edges GROUP BY src, dst),
rows_ AS (SELECT count(*) AS n FROM (SELECT DISTINCT src, dst, weight FROM road_edges) t)
SELECT (SELECT count(*) FROM road_edges) AS edges,
       (SELECT count(*) FROM v) AS vertices,
       (SELECT count(*) FROM road_edges WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM road_edges WHERE weight IS NULL) AS null_weights,
       (SELECT count(*) FROM road_edges WHERE weight = 0) AS zero_weights,
       (SELECT count(*) FROM road_edges) - (SELECT n FROM rows_) AS repeated_rows,
       (SELECT count(*) FROM pairs WHERE c > 1) AS parallel_pairs,
       (SELECT count(*) FROM v WHERE id NOT IN (SELECT src FROM road_edges)) AS dead_ends
