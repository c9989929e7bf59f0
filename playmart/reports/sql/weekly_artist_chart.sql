-- uses: songplays
WITH ranked AS (
    SELECT date_trunc('week', start_ts)::DATE AS week_start, artist_id, count(*) AS plays,
        (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, artist_id))::INTEGER
            AS place
    FROM songplays
    WHERE start_ts IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.week_start, a.place, a.artist_id, a.plays, b.place AS previous_place
FROM ranked a LEFT JOIN ranked b ON b.artist_id = a.artist_id AND b.week_start = a.week_start - 7
WHERE a.place <= 20
