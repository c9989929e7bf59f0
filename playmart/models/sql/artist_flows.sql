-- One row per listen: its artist, and the artist of the session's next listen if there is one.
SELECT artist, lead(artist) OVER (
    PARTITION BY session_id ORDER BY ts, item_in_session NULLS LAST, artist
) AS next_artist
FROM (
    SELECT DISTINCT * FROM stage_logs
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL
)
