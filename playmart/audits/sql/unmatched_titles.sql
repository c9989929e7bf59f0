-- uses: log_events, dim_song
SELECT artist, song, count(*) AS events, count(DISTINCT user_no) AS listeners,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM log_events
WHERE song IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_song WHERE title = song)
GROUP BY artist, song
