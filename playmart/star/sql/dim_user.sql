-- uses: log_events
SELECT DISTINCT user_no AS user_id, first_name, last_name, gender, level
FROM log_events
WHERE user_no IS NOT NULL
