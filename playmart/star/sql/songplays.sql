-- The fact without its id, whose values are arbitrary.
-- uses: log_events, dim_song
SELECT strftime(start_ts, '%Y%m%d%H%M%S') AS time_id, start_ts, user_no AS user_id, level,
    song_id, artist_id, session_id, location, user_agent
FROM log_events JOIN dim_song ON title = song
