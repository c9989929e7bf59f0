-- uses: dim_user_history
SELECT date_trunc('week', make_timestamp(valid_from * 1000))::DATE AS week_start,
    count(*) FILTER (level = 'paid' AND version = 1) AS joined_paying,
    count(*) FILTER (level = 'paid' AND version > 1) AS upgrades,
    count(*) FILTER (level_before = 'paid') AS downgrades,
    joined_paying + upgrades - downgrades AS net_change
FROM (
    SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY version) AS level_before
    FROM dim_user_history
)
WHERE 'paid' IN (level, level_before) AND valid_from BETWEEN -62135596800000 AND 253402300799999
GROUP BY week_start
