-- uses: raw_records, staging_columns
SELECT source, field,
    CASE kind
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records,
    count(DISTINCT file_path) AS files,
    bool_or(EXISTS (
        SELECT 1 FROM staging_columns c
        WHERE c.source = members.source AND regexp_extract(c.path, '^\$\."?([^."\[]+)', 1) = field
    )) AS mapped
FROM (
    SELECT source, file_path, member.key AS field, member.type AS kind
    FROM raw_records, json_each(if(is_object, raw_text, '{}')) member
) members
GROUP BY 1, 2, 3
