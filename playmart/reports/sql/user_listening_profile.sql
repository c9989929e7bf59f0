-- uses: songplays
WITH days AS (
    SELECT DISTINCT user_id, start_ts::DATE AS day FROM songplays WHERE start_ts IS NOT NULL
), streaks AS (
    SELECT a.user_id, min(b.day) - a.day + 1 AS streak
    FROM days a JOIN days b ON b.user_id = a.user_id AND b.day >= a.day
    WHERE NOT EXISTS (SELECT 1 FROM days c WHERE c.user_id = b.user_id AND c.day = b.day + 1)
    GROUP BY a.user_id, a.day
), favourites AS (
    SELECT user_id, artist_id
    FROM songplays
    WHERE artist_id IS NOT NULL
    GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
    count(DISTINCT artist_id) AS artists, count(DISTINCT session_id) AS sessions,
    min(start_ts) AS first_play, max(start_ts) AS last_play,
    count(DISTINCT start_ts::DATE) AS active_days,
    (SELECT coalesce(max(streak), 0) FROM streaks s WHERE s.user_id = p.user_id) AS longest_streak,
    (SELECT f.artist_id FROM favourites f WHERE f.user_id = p.user_id) AS top_artist_id
FROM songplays p
WHERE user_id IS NOT NULL
GROUP BY user_id
