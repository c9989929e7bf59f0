-- uses: log_events, dim_song, dim_artist
SELECT strftime(start_ts, '%Y%m%d%H%M%S') AS time_id, start_ts, user_no AS user_id, level,
    song_id, artist_id, session_id, location, user_agent
FROM log_events e JOIN dim_song s ON title = song
WHERE EXISTS (SELECT 1 FROM dim_artist a WHERE a.artist_id = s.artist_id AND a.name = e.artist)
