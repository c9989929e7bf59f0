-- uses: log_events
SELECT session_id, min(user_no) AS user_id, count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS listens, min(ts) AS first_ts,
    max(ts) - min(ts) AS duration_ms,
    first(page ORDER BY ts DESC, item_in_session DESC NULLS LAST, page DESC NULLS LAST)
        AS exit_page,
    greatest(max(item_in_session)::BIGINT + 1, 0)
        - count(DISTINCT item_in_session) FILTER (item_in_session >= 0) AS missing_items
FROM (SELECT DISTINCT * FROM log_events WHERE session_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY session_id
