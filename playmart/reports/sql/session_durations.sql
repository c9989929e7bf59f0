-- Each week's session durations in ascending order: what the estimated quantiles are drawn from.
-- uses: log_events
SELECT week_start, list(duration ORDER BY duration) AS durations
FROM (
    SELECT date_trunc('week', min(event_date))::DATE AS week_start, max(ts) - min(ts) AS duration
    FROM log_events
    WHERE session_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY session_id
)
GROUP BY week_start
