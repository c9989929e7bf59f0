-- uses: raw_records, load_error_report
SELECT source, folder, files, records, if(failed, 'failed', 'loaded') AS status,
    if(failed, 0, records) AS staged_rows
FROM (
    SELECT source, array_to_string(list_slice(string_split(file_path, '/'), 1, -2), '/') AS folder,
        count(DISTINCT file_path) AS files,
        count(*) FILTER (NOT is_blank) AS records,
        bool_or(EXISTS (
            SELECT 1 FROM load_error_report e
            WHERE e.source = r.source AND e.file_path = r.file_path
        )) AS failed
    FROM raw_records r
    GROUP BY 1, 2
)
