-- The good log lines as staging rows, each with its file.
-- uses: delivered_lines
SELECT * EXCLUDE (line_no) FROM delivered_lines
