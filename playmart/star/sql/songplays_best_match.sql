-- uses: log_events, dim_song, dim_artist
SELECT strftime(start_ts, '%Y%m%d%H%M%S') AS time_id, start_ts, user_no AS user_id, level,
    song_id, artist_id, session_id, location, user_agent, artist_agrees,
    count(*) OVER (PARTITION BY event_no) AS candidates
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM dim_artist a WHERE a.artist_id = s.artist_id AND a.name = e.artist
    ) AS artist_agrees
    FROM (SELECT *, row_number() OVER () AS event_no FROM log_events) e
    JOIN dim_song s ON title = song
)
QUALIFY row_number() OVER (
    PARTITION BY event_no
    ORDER BY artist_agrees DESC, abs(duration::DOUBLE - length::DOUBLE) NULLS LAST, song_id,
        artist_id NULLS LAST
) = 1
