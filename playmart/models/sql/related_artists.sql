-- uses: songplays
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS size
    FROM (
        SELECT DISTINCT artist_id, user_id FROM songplays
        WHERE artist_id IS NOT NULL AND user_id IS NOT NULL
    )
)
SELECT artist_id,
    (row_number() OVER (PARTITION BY artist_id ORDER BY jaccard DESC, related_id))::INTEGER
        AS place,
    related_id, shared, jaccard
FROM (
    SELECT a.artist_id, b.artist_id AS related_id, count(*) AS shared,
        shared / (a.size + b.size - shared) AS jaccard
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.artist_id != b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.size, b.size
)
WHERE shared >= 3
QUALIFY place <= 10
