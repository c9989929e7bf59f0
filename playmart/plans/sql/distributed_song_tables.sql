-- uses: songplays, dim_song
SELECT s.*, count(p.song_id) AS plays, count(DISTINCT p.user_id) AS listeners
FROM dim_song s LEFT JOIN songplays p ON p.song_id = s.song_id
GROUP BY ALL
