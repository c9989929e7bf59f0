-- The true numbers that the listener sketches estimate.
-- uses: songplays
SELECT artist_id, period, count(DISTINCT user_id) AS listeners
FROM (
    SELECT *, unnest([strftime(start_ts, '%Y-%m'), 'all']) AS period
    FROM songplays
    WHERE artist_id IS NOT NULL AND user_id IS NOT NULL AND start_ts IS NOT NULL
)
GROUP BY ALL
