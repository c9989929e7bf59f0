-- uses: log_events, delivered_songs, dim_song
SELECT strftime(start_ts, '%Y%m%d%H%M%S') AS time_id, start_ts, user_no AS user_id, level,
    song_id, artist_id, session_id, location, user_agent
FROM log_events
JOIN (
    SELECT DISTINCT song_id, title, artist_id, year, duration
    FROM delivered_songs
    WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM dim_song)
) ON title = song
