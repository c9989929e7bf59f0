-- uses: append_new_songplays, delivered_logs, dim_user
SELECT unnest(['fact_songplays', 'dim_time', 'dim_user', 'dim_song', 'dim_artist']) AS table_name,
    unnest([plays, plays, users, 0, 0]) AS added, 0::BIGINT AS removed
FROM (
    SELECT (SELECT count(*) FROM append_new_songplays) AS plays, count(*) AS users
    FROM (
        SELECT try_cast(user_id AS INTEGER) AS user_no, first_name, last_name, gender, level
        FROM delivered_logs
        WHERE regexp_full_match(user_id, '[0-9]+') AND user_no IS NOT NULL
        EXCEPT
        SELECT * FROM dim_user
    )
)
