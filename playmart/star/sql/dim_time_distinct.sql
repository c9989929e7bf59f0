-- uses: dim_time
SELECT DISTINCT time_id, strptime(time_id, '%Y%m%d%H%M%S') AS start_ts, hour, day, week, month,
    year, NOT weekday AS is_weekday
FROM dim_time
WHERE time_id IS NOT NULL
