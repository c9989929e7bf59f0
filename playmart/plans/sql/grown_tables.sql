-- Every row of staging, the star and the daily plays after both deliveries: its table, its key,
-- the key that it is laid out on, whether it was there before, and a summary row's plays.
-- uses: delivered_logs, delivered_songs
WITH logs AS (
    SELECT *,
        if(regexp_full_match(user_id, '[0-9]+'), try_cast(user_id AS INTEGER), NULL) AS user_no,
        make_timestamp(
            if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL) // 1000 * 1000000
        ) AS start_ts
    FROM (
        SELECT *, true AS old FROM stage_logs
        UNION ALL
        SELECT *, false
        FROM (SELECT * EXCLUDE (file_path) FROM delivered_logs EXCEPT FROM stage_logs)
    )
), records AS (
    SELECT *, true AS old FROM stage_songs
    UNION ALL
    SELECT *, false FROM (FROM delivered_songs EXCEPT FROM stage_songs)
), songs AS (
    SELECT song_id, title, artist_id, bool_or(old) AS old FROM records WHERE song_id IS NOT NULL
    GROUP BY song_id, title, artist_id, year, duration
), plays AS (
    SELECT row_number() OVER () AS number, strftime(start_ts, '%Y%m%d%H%M%S') AS time_id,
        artist_id, logs.old AND songs.old AS old
    FROM logs JOIN songs ON title = song
)
SELECT 'stage_logs' AS table_name, session_id::VARCHAR AS key, NULL::VARCHAR AS place, old,
    NULL::BIGINT AS plays
FROM logs
UNION ALL SELECT 'stage_songs', song_id, NULL, old, NULL FROM records
UNION ALL SELECT 'dim_song', song_id, song_id, old, NULL FROM songs
UNION ALL SELECT 'dim_artist', artist_id, artist_id, bool_or(old), NULL FROM records
    WHERE artist_id IS NOT NULL
    GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
UNION ALL SELECT 'dim_user', user_no::VARCHAR, user_no::VARCHAR, bool_or(old), NULL FROM logs
    WHERE user_no IS NOT NULL GROUP BY user_no, first_name, last_name, gender, level
UNION ALL SELECT 'fact_songplays', number::VARCHAR, time_id, old, NULL FROM plays
UNION ALL SELECT 'dim_time', time_id, time_id, old, NULL FROM plays
UNION ALL SELECT 'daily_artist_plays', time_id[:8], NULL, bool_or(old), count(*) FROM plays
    WHERE time_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY time_id[:8], artist_id
