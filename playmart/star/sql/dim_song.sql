SELECT DISTINCT song_id, title, artist_id, year, duration
FROM stage_songs
WHERE song_id IS NOT NULL
