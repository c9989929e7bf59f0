-- The good log lines as staging rows, each with its file and line.
-- uses: good_records
SELECT t[1] AS artist, t[2] AS auth, t[3] AS first_name, t[4] AS gender,
    try_cast(n[5] AS INTEGER) AS item_in_session, t[6] AS last_name,
    try_cast(t[7] AS FLOAT) AS length, t[8] AS level, t[9] AS location, t[10] AS method,
    t[11] AS page, try_cast(n[12] AS BIGINT) AS registration,
    try_cast(n[13] AS BIGINT) AS session_id, t[14] AS song, try_cast(n[15] AS INTEGER) AS status,
    try_cast(n[16] AS BIGINT) AS ts, t[17] AS user_agent, t[18] AS user_id,
    file_path, line_no
FROM good_records
WHERE source = 'logs'
