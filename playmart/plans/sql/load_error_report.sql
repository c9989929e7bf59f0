-- uses: raw_records, raw_values
SELECT source, file_path, raw_text, 'malformed' AS reason, NULL::VARCHAR AS column_name
FROM raw_records
WHERE NOT is_blank AND NOT is_object
UNION ALL
SELECT source, file_path, raw_text, reason, column_name
FROM raw_values
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, file_path, line_no ORDER BY ordinal) = 1
