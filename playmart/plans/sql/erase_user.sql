-- uses: log_events, songplays, dim_user, dim_song, dim_artist
WITH daily AS (
    SELECT count(*) FILTER (user_id IS DISTINCT FROM 42) AS others,
        count(*) FILTER (user_id != 42) AS known_others, count(user_id) AS known
    FROM songplays WHERE start_ts IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY start_ts::DATE, artist_id
), sizes(table_name, before, removed) AS (
    SELECT 'stage_logs', count(*), count(*) FILTER (user_no = 42) FROM log_events
    UNION ALL SELECT 'stage_songs', count(*), 0 FROM stage_songs
    UNION ALL SELECT 'dim_song', count(*), 0 FROM dim_song
    UNION ALL SELECT 'dim_artist', count(*), 0 FROM dim_artist
    UNION ALL SELECT 'dim_user', count(*), count(*) FILTER (user_id = 42) FROM dim_user
    UNION ALL SELECT 'fact_songplays', count(*), count(*) FILTER (user_id = 42) FROM songplays
    UNION ALL SELECT 'dim_time', count(*), count(*) FILTER (user_id = 42) FROM songplays
    UNION ALL SELECT 'daily_artist_plays', count(*), count(*) FILTER (others = 0) FROM daily
    UNION ALL SELECT 'daily_artist_listeners', count(*), count(*) FILTER (known_others = 0)
    FROM daily WHERE known > 0
)
SELECT table_name, before - removed AS row_count, removed,
    CASE table_name
        WHEN 'daily_artist_plays' THEN (SELECT coalesce(sum(others), 0)::BIGINT FROM daily)
    END AS plays
FROM sizes
