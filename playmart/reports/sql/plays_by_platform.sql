-- uses: songplays
SELECT coalesce(nullif(lower(regexp_extract(user_agent, '\(([A-Za-z]*)', 1)), ''), 'unknown')
        AS platform,
    level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    count(DISTINCT session_id) AS sessions
FROM songplays
GROUP BY ALL
