-- uses: songplays
SELECT location,
    (row_number() OVER (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist_id))
        ::INTEGER AS place,
    artist_id, listeners, plays, plays / sum(plays) OVER (PARTITION BY location) AS share
FROM (
    SELECT location, artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM songplays
    WHERE artist_id IS NOT NULL AND location != ''
    GROUP BY ALL
)
QUALIFY place <= 3
