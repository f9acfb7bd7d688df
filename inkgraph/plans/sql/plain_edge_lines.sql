-- Unweighted edges parsed from raw edge lines.
WITH f AS (
    SELECT file, line_no, line, regexp_extract_all(coalesce(line, ''), '[^ \t\r\f]+') AS fs FROM edge_lines
)
SELECT file, line_no, CAST(fs[1] AS BIGINT) AS src, CAST(fs[2] AS BIGINT) AS dst
FROM f
WHERE len(fs) >= 2
  AND regexp_full_match(fs[1], '[+-]?[0-9]+') AND regexp_full_match(fs[2], '[+-]?[0-9]+')
  AND try_cast(fs[1] AS BIGINT) IS NOT NULL AND try_cast(fs[2] AS BIGINT) IS NOT NULL
