-- uses: songplays
SELECT user_id, ln(count(*)) AS log_plays, count(DISTINCT artist_id) / count(*) AS variety,
    count(*) FILTER (level = 'paid') / count(*) AS paid_share,
    count(*) FILTER (hour(start_ts) >= 18) / count(*) AS evening_share
FROM songplays
WHERE user_id IS NOT NULL AND start_ts IS NOT NULL
GROUP BY user_id
