-- uses: log_events
SELECT user_no AS user_id, (row_number() OVER in_order)::INTEGER AS version, level,
    ts AS valid_from, lead(ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM (
        SELECT user_no, ts, max(level) AS level
        FROM log_events
        WHERE user_no IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_no ORDER BY ts)
)
WINDOW in_order AS (PARTITION BY user_no ORDER BY ts)
