-- uses: songplays
SELECT time_id, hour(start_ts)::INTEGER AS hour, day(start_ts)::INTEGER AS day,
    week(start_ts)::INTEGER AS week, month(start_ts)::INTEGER AS month,
    year(start_ts)::INTEGER AS year, coalesce(isodow(start_ts) > 5, false) AS weekday
FROM songplays
