-- uses: dim_song
SELECT *, events * (song_rows - 1) AS extra_plays
FROM (
    SELECT title, count(*) AS song_rows, count(DISTINCT artist_id) AS artists,
        (SELECT count(*) FROM stage_logs WHERE song = title) AS events
    FROM dim_song
    WHERE title IS NOT NULL
    GROUP BY title
    HAVING count(*) > 1
)
