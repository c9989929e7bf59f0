-- uses: log_events
WITH daily AS (
    SELECT day, n, count(*) FILTER (silent_days > 365) OVER (ORDER BY day) AS stretch
    FROM (
        SELECT event_date AS day, count(*) AS n,
            event_date - lag(event_date) OVER (ORDER BY event_date) - 1 AS silent_days
        FROM log_events WHERE event_date IS NOT NULL GROUP BY event_date
    )
), main AS (
    SELECT stretch, min(day) AS first_day, max(day) AS last_day
    FROM daily GROUP BY stretch ORDER BY sum(n) DESC, stretch DESC LIMIT 1
)
SELECT *,
    CASE
        WHEN events = 0 THEN 'missing'
        WHEN events * 1.6 <= expected THEN 'low'
        WHEN events >= expected * 1.6 THEN 'high'
        WHEN expected IS NOT NULL THEN 'normal'
    END AS verdict
FROM (
    SELECT event_date,
        coalesce((SELECT n FROM daily WHERE day = event_date), 0) AS events,
        (SELECT median(n) FROM daily WHERE abs(event_date - day) IN (7, 14, 21, 28)) AS expected
    FROM (SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS event_date FROM main)
)
UNION ALL
SELECT day, n, NULL, 'stray' FROM daily ANTI JOIN main USING (stretch)
