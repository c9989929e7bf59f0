-- uses: log_events, dim_song
SELECT *, seconds / sum(seconds) OVER (PARTITION BY month_start) AS share
FROM (
    SELECT date_trunc('month', event_date)::DATE AS month_start, artist_id,
        sum(length::DOUBLE / claimants) AS seconds
    FROM (
        SELECT DISTINCT * FROM log_events
        WHERE page = 'NextSong' AND event_date IS NOT NULL AND isfinite(length) AND length > 0
    )
    JOIN (SELECT *, count(*) OVER (PARTITION BY title) AS claimants FROM dim_song) ON title = song
    GROUP BY ALL
)
