-- Every raw record of both sources, and whether it is blank or exactly one JSON object.
SELECT *,
    NOT regexp_matches(raw_text, '[^ \t\r\n\f\v]') AS is_blank,
    CASE WHEN json_valid(raw_text) THEN json_type(raw_text) = 'OBJECT' ELSE false END AS is_object
FROM (
    SELECT 'logs' AS source, file_path, line_no, raw_text FROM log_lines
    UNION ALL
    SELECT 'songs', file_path, 1, raw_text FROM song_files
)
