-- uses: songplays, dim_user, dim_song, dim_artist, dim_time
SELECT dimension, count(*) FILTER (matches = 0) AS unresolved,
    count(*) FILTER (matches = 1) AS matched_once, count(*) FILTER (matches > 1) AS matched_many,
    sum(matches)::BIGINT AS joined_rows
FROM (
    SELECT unnest(['dim_user', 'dim_song', 'dim_artist', 'dim_time', 'all']) AS dimension,
        unnest([users, songs, artists, times, users * songs * artists * times]) AS matches
    FROM (
        SELECT
            (SELECT count(*) FROM dim_user d WHERE d.user_id = p.user_id) AS users,
            (SELECT count(*) FROM dim_song d WHERE d.song_id = p.song_id) AS songs,
            (SELECT count(*) FROM dim_artist d WHERE d.artist_id = p.artist_id) AS artists,
            (SELECT count(*) FROM dim_time d WHERE d.time_id = p.time_id) AS times
        FROM songplays p
    )
)
GROUP BY dimension
