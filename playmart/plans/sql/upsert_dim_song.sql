-- uses: delivered_songs
WITH versions AS (
    SELECT song_id, title, artist_id, year, duration, staged
    FROM (SELECT *, true AS staged FROM stage_songs UNION ALL SELECT *, false FROM delivered_songs)
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id, staged
        ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST,
            artist_id DESC NULLS LAST
    ) = 1
)
SELECT a.* EXCLUDE (staged),
    CASE
        WHEN b.song_id IS NULL THEN 'inserted'
        WHEN (a.title, a.artist_id, a.year, a.duration)
            IS DISTINCT FROM (b.title, b.artist_id, b.year, b.duration) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (SELECT DISTINCT ON (song_id) * FROM versions ORDER BY staged) a
LEFT JOIN (SELECT * FROM versions WHERE staged) b ON a.song_id = b.song_id
