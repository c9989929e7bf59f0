-- uses: log_events
WITH once AS (
    SELECT DISTINCT * FROM log_events WHERE user_no IS NOT NULL AND ts IS NOT NULL
), free AS (
    SELECT * FROM once WHERE page = 'NextSong' AND level = 'free'
), viewed AS (
    SELECT *, (
        SELECT min(ts) FROM once e WHERE e.user_no = f.user_no AND page = 'Upgrade' AND ts > free_ts
    ) AS viewed_ts
    FROM (SELECT user_no, min(ts) AS free_ts FROM free GROUP BY user_no) f
), confirmed AS (
    SELECT *, (
        SELECT min(ts) FROM once e
        WHERE e.user_no = v.user_no AND page = 'Confirm Upgrade' AND ts > viewed_ts
    ) AS confirmed_ts
    FROM viewed v
)
SELECT user_no AS user_id, free_ts, viewed_ts, confirmed_ts,
    count(*) FILTER (confirmed_ts IS NULL OR ts < confirmed_ts) AS free_listens
FROM confirmed JOIN free USING (user_no)
GROUP BY ALL
