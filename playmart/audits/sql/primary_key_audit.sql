-- The fact's ids are unique by construction, so only the dimensions can give rows.
-- uses: dim_user, dim_song, dim_artist
SELECT 'dim_user' AS table_name, user_id::VARCHAR AS key_value, count(*) AS row_count,
    concat_ws(',',
        if(count(DISTINCT [first_name]) > 1, 'first_name', NULL),
        if(count(DISTINCT [last_name]) > 1, 'last_name', NULL),
        if(count(DISTINCT [gender]) > 1, 'gender', NULL),
        if(count(DISTINCT [level]) > 1, 'level', NULL)
    ) AS conflicts
FROM dim_user GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_song', song_id, count(*),
    concat_ws(',',
        if(count(DISTINCT [title]) > 1, 'title', NULL),
        if(count(DISTINCT [artist_id]) > 1, 'artist_id', NULL),
        if(count(DISTINCT [year]) > 1, 'year', NULL),
        if(count(DISTINCT [duration]) > 1, 'duration', NULL)
    )
FROM dim_song GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_artist', artist_id, count(*),
    concat_ws(',',
        if(count(DISTINCT [name]) > 1, 'name', NULL),
        if(count(DISTINCT [location]) > 1, 'location', NULL),
        if(count(DISTINCT [latitude]) > 1, 'latitude', NULL),
        if(count(DISTINCT [longitude]) > 1, 'longitude', NULL)
    )
FROM dim_artist GROUP BY artist_id HAVING count(*) > 1
