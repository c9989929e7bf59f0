-- uses: songplays, dim_user, dim_song, dim_artist, dim_time
SELECT user_id, song_id, artist_id, time_id
FROM songplays
WHERE user_id IN (SELECT user_id FROM dim_user)
    AND song_id IN (SELECT song_id FROM dim_song)
    AND artist_id IN (SELECT artist_id FROM dim_artist)
    AND time_id IN (SELECT time_id FROM dim_time)
