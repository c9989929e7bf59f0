-- uses: delivered_logs
WITH seen AS (
    SELECT try_cast(user_id AS INTEGER) AS user_no, *
    FROM (
        SELECT *, true AS staged FROM stage_logs
        UNION ALL
        SELECT * EXCLUDE (file_path), false FROM delivered_logs
    )
    WHERE regexp_full_match(user_id, '[0-9]+') AND user_no IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_no
        ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST, last_name DESC NULLS LAST,
            first_name DESC NULLS LAST, gender DESC NULLS LAST
    ) AS place
    FROM seen
)
SELECT a.user_no AS user_id, a.first_name, a.last_name, a.gender, a.level, a.ts AS last_ts,
    CASE
        WHEN b.user_no IS NULL THEN 'inserted'
        WHEN (a.first_name, a.last_name, a.gender, a.level)
            IS DISTINCT FROM (b.first_name, b.last_name, b.gender, b.level) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (SELECT * FROM ranked WHERE place = 1) a
LEFT JOIN (SELECT DISTINCT ON (user_no) * FROM ranked WHERE staged ORDER BY place) b
    ON a.user_no = b.user_no
