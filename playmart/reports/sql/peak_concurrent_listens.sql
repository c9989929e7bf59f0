-- uses: log_events
WITH listens AS (
    SELECT event_date, ts, ts + floor(length)::BIGINT * 1000 AS ends
    FROM (
        SELECT DISTINCT * FROM log_events
        WHERE page = 'NextSong' AND event_date IS NOT NULL AND length BETWEEN 1 AND 86400
    )
), loads AS (
    SELECT a.event_date, a.ts, a.starts, count(*) AS running
    FROM (SELECT event_date, ts, count(*) AS starts FROM listens GROUP BY ALL) a
    JOIN listens b ON b.ts <= a.ts AND a.ts < b.ends
    GROUP BY ALL
)
SELECT event_date, sum(starts)::BIGINT AS listens, max(running) AS peak,
    first(ts ORDER BY running DESC, ts) AS peak_ts
FROM loads
GROUP BY event_date
