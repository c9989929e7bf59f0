-- uses: songplays, dim_user
SELECT gender, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    count(DISTINCT song_id) AS songs
FROM songplays JOIN (SELECT DISTINCT user_id, gender FROM dim_user) USING (user_id)
GROUP BY ALL
