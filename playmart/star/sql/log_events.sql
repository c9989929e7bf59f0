-- Every staged event, with its user as a number and its time as a timestamp and a date.
SELECT *,
    CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN try_cast(user_id AS INTEGER) END AS user_no,
    make_timestamp(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL) // 1000 * 1000000)
        AS start_ts,
    make_timestamp(if(start_ts IS NULL, NULL, ts) * 1000)::DATE AS event_date
FROM stage_logs
