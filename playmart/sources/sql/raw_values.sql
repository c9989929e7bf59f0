-- One row per well-formed record and staging column: the value as text, and why it doesn't fit.
-- uses: raw_records, staging_columns
SELECT *,
    CASE
        WHEN text IS NULL THEN NULL
        WHEN kind IN ('OBJECT', 'ARRAY') THEN 'bad_value'
        WHEN data_type = 'string' THEN CASE WHEN strlen(text) > width THEN 'too_long' END
        WHEN NOT regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN 'bad_value'
        WHEN data_type = 'float' AND isfinite(try_cast(text AS FLOAT)) THEN NULL
        WHEN data_type = 'decimal(18,0)' AND try_cast(number AS DECIMAL(18, 0)) IS NOT NULL
            THEN NULL
        WHEN data_type = 'int' AND try_cast(number AS INTEGER) = number THEN NULL
        WHEN data_type = 'bigint' AND try_cast(number AS BIGINT) = number THEN NULL
        ELSE 'bad_value'
    END AS reason
FROM (
    SELECT *, try_cast(text AS DECIMAL(38, 15)) AS number
    FROM (
        SELECT *,
            json_extract_string(if(is_object, raw_text, NULL), path) AS text,
            json_type(if(is_object, raw_text, NULL), path) AS kind
        FROM raw_records JOIN staging_columns USING (source)
        WHERE is_object
    )
)
