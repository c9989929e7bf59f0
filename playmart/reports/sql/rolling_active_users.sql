-- uses: log_events
WITH days AS (
    SELECT DISTINCT user_no, start_ts::DATE AS day
    FROM log_events
    WHERE user_no IS NOT NULL AND start_ts IS NOT NULL
)
SELECT event_date, count(DISTINCT user_no) FILTER (day = event_date) AS users_1d,
    count(DISTINCT user_no) FILTER (day > event_date - 7) AS users_7d,
    count(DISTINCT user_no) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM days)
JOIN days ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
