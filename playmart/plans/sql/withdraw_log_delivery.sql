-- uses: delivered_logs, delivered_songs, load_error_report
WITH logs AS (
    SELECT *, NOT starts_with(file_path, 'logs/2025/03/29/') AS stays,
        if(regexp_full_match(user_id, '[0-9]+'), try_cast(user_id AS INTEGER), NULL) AS user_no,
        if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL) // 1000 AS second
    FROM delivered_logs
), songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration
    FROM delivered_songs WHERE song_id IS NOT NULL
), plays AS (
    SELECT stays, second, row_number() OVER () AS number FROM logs JOIN songs ON title = song
), stored(table_name, key, stays) AS (
    SELECT 'stage_logs', session_id::VARCHAR, stays FROM logs
    UNION ALL SELECT 'stage_songs', song_id, true FROM delivered_songs
    UNION ALL SELECT 'dim_song', song_id, true FROM songs
    UNION ALL SELECT 'dim_artist', artist_id, true FROM delivered_songs WHERE artist_id IS NOT NULL
        GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    UNION ALL SELECT 'dim_user', user_no::VARCHAR, bool_or(stays) FROM logs
        WHERE user_no IS NOT NULL GROUP BY user_no, first_name, last_name, gender, level
    UNION ALL SELECT 'fact_songplays', number::VARCHAR, stays FROM plays
    UNION ALL SELECT 'dim_time', second::VARCHAR, stays FROM plays
)
SELECT table_name, count(*) FILTER (stays) AS row_count,
    count(DISTINCT key) FILTER (stays) AS distinct_keys,
    (
        SELECT count(*) FROM load_error_report
        WHERE 'stage_' || source = table_name AND NOT starts_with(file_path, 'logs/2025/03/29/')
    ) AS rejected,
    count(*) FILTER (NOT stays) AS removed
FROM stored
GROUP BY table_name
