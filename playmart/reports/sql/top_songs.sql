-- uses: songplays, dim_song, dim_artist
SELECT (row_number() OVER (ORDER BY count(*) DESC, song_id))::INTEGER AS place, song_id,
    (SELECT min(title) FROM dim_song s WHERE s.song_id = p.song_id) AS title,
    min((SELECT min(name) FROM dim_artist a WHERE a.artist_id = p.artist_id)) AS artist_name,
    count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays p
GROUP BY song_id
QUALIFY place <= 100
