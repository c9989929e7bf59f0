-- uses: songplays
SELECT ['day', 'month', 'year', 'all'][bit_count(grouping(year, month, day)) + 1] AS grain,
    year, month, day, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    count(DISTINCT session_id) AS sessions, count(DISTINCT song_id) AS songs
FROM (
    SELECT *, year(start_ts)::INTEGER AS year, month(start_ts)::INTEGER AS month,
        day(start_ts)::INTEGER AS day
    FROM songplays
    WHERE start_ts IS NOT NULL
)
GROUP BY ROLLUP (year, month, day)
