-- Non-blank raw edge lines the weighted reader rejects, with the reason.
WITH f AS (
    SELECT file, line_no, line, regexp_extract_all(coalesce(line, ''), '[^ \t\r\f]+') AS fs FROM edge_lines
),
c AS (
    SELECT file, line_no, line,
           CASE WHEN len(fs) < 3 THEN 'too_few_fields'
                WHEN NOT (regexp_full_match(fs[1], '[+-]?[0-9]+') AND regexp_full_match(fs[2], '[+-]?[0-9]+')
                          AND regexp_full_match(fs[3], '[+-]?[0-9]+')) THEN 'not_integer'
                WHEN try_cast(fs[1] AS BIGINT) IS NULL OR try_cast(fs[2] AS BIGINT) IS NULL
                     OR try_cast(fs[3] AS BIGINT) IS NULL THEN 'out_of_range'
           END AS reason
    FROM f WHERE len(fs) > 0
)
SELECT file, line_no, line, reason FROM c WHERE reason IS NOT NULL
