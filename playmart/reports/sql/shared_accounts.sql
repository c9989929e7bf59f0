-- uses: log_events
WITH sessions AS (
    SELECT user_no, session_id, min(ts) AS first_ts, max(ts) AS last_ts
    FROM log_events
    WHERE user_no IS NOT NULL AND session_id IS NOT NULL AND start_ts IS NOT NULL
    GROUP BY ALL
)
SELECT user_no AS user_id, count(*) AS sessions,
    count(*) FILTER (open_sessions > 1) AS overlapping_starts, max(open_sessions) AS peak_sessions
FROM (
    SELECT a.user_no, a.session_id, count(*) AS open_sessions
    FROM sessions a
    JOIN sessions b ON b.user_no = a.user_no AND a.first_ts BETWEEN b.first_ts AND b.last_ts
    GROUP BY ALL
)
GROUP BY user_no
HAVING peak_sessions > 1
