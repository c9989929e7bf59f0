SELECT song, (row_number() OVER (PARTITION BY song ORDER BY count(*) DESC, next_song))::INTEGER
        AS place,
    next_song, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY song) AS probability
FROM (
    SELECT song, lead(song) OVER (
        PARTITION BY session_id ORDER BY ts, item_in_session NULLS LAST, song
    ) AS next_song
    FROM (
        SELECT DISTINCT * FROM stage_logs
        WHERE page = 'NextSong' AND session_id IS NOT NULL AND ts IS NOT NULL AND song IS NOT NULL
    )
)
WHERE song != next_song
GROUP BY song, next_song
QUALIFY place <= 5
