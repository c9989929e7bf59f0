-- uses: log_events, dim_song
SELECT event_date, count(*) AS resent_events, sum(extra)::BIGINT AS extra_copies,
    sum(extra * (SELECT count(*) FROM dim_song WHERE title = song))::BIGINT AS extra_plays
FROM (SELECT *, count(*) - 1 AS extra FROM log_events GROUP BY ALL)
WHERE extra > 0
GROUP BY event_date
