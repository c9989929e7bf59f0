-- uses: delivered_lines, raw_records
SELECT *, NULL::INTEGER AS client_build, NULL::VARCHAR AS first_tag, NULL::BOOLEAN AS offline
FROM stage_logs
UNION ALL
SELECT * EXCLUDE (file_path, line_no, build, tag, flag),
    try_cast(try_cast(build ->> '$' AS DOUBLE) AS INTEGER), tag ->> '$', flag::VARCHAR = 'true'
FROM delivered_lines
JOIN (
    SELECT file_path, line_no,
        nullif((object -> '$.client.build')::VARCHAR, 'null')::JSON AS build,
        nullif((object -> '$.tags[0]')::VARCHAR, 'null')::JSON AS tag,
        nullif((object -> '$.offline')::VARCHAR, 'null')::JSON AS flag
    FROM (SELECT *, if(is_object, raw_text, NULL) AS object FROM raw_records WHERE source = 'logs')
) USING (file_path, line_no)
WHERE (flag IS NULL OR json_type(flag) = 'BOOLEAN')
    AND (tag IS NULL OR json_type(tag) NOT IN ('OBJECT', 'ARRAY') AND strlen(tag ->> '$') <= 255)
    AND (
        build IS NULL
        OR regexp_full_match(build ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND try_cast(build ->> '$' AS DOUBLE)
            = try_cast(try_cast(build ->> '$' AS DOUBLE) AS INTEGER)
    )
