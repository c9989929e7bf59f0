-- uses: songplays, dim_time
SELECT weekday AS is_weekend, hour, count(*) AS plays,
    count(*) FILTER (level = 'free') AS free_plays, count(*) FILTER (level = 'paid') AS paid_plays,
    count(DISTINCT user_id) AS listeners
FROM songplays JOIN (SELECT DISTINCT * FROM dim_time) USING (time_id)
GROUP BY ALL
