-- uses: songplays, dim_user, dim_song, dim_artist, dim_time
SELECT start_ts, p.user_id, first_name, last_name, gender, p.level, p.song_id, title, duration,
    p.artist_id, a.name AS artist_name, t.year, month, hour, weekday
FROM songplays p
JOIN (SELECT DISTINCT ON (user_id) * FROM dim_user ORDER BY ALL NULLS LAST) u
    ON u.user_id = p.user_id
JOIN (SELECT DISTINCT ON (song_id) * FROM dim_song ORDER BY ALL NULLS LAST) s
    ON s.song_id = p.song_id
JOIN (SELECT DISTINCT ON (artist_id) * FROM dim_artist ORDER BY ALL NULLS LAST) a
    ON a.artist_id = p.artist_id
JOIN (SELECT DISTINCT * FROM dim_time) t ON t.time_id = p.time_id
