-- uses: songplays, dim_song
SELECT decade, count(*) AS songs, count(*) FILTER (played > 0) AS played_songs,
    sum(played)::BIGINT AS plays, played_songs / songs AS coverage
FROM (
    SELECT max(year) FILTER (year > 0) // 10 * 10 AS decade,
        (SELECT count(*) FROM songplays p WHERE p.song_id = s.song_id) AS played
    FROM dim_song s
    GROUP BY song_id
)
GROUP BY decade
