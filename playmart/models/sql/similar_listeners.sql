-- uses: log_events
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_no) AS size
    FROM (
        SELECT DISTINCT user_no, song FROM log_events
        WHERE page = 'NextSong' AND user_no IS NOT NULL AND song IS NOT NULL
    )
    QUALIFY size >= 10
)
SELECT a.user_no AS user_a, b.user_no AS user_b, count(*) AS shared,
    shared / (a.size + b.size - shared) AS jaccard
FROM heard a JOIN heard b ON a.song = b.song AND a.user_no < b.user_no
GROUP BY a.user_no, b.user_no, a.size, b.size
HAVING jaccard >= 0.5
