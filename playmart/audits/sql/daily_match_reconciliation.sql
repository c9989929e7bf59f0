-- uses: log_events, dim_song
SELECT event_date, count(*) AS events, count(*) FILTER (song IS NULL) AS without_song,
    count(song) FILTER (matches = 0) AS unmatched, count(*) FILTER (matches = 1) AS matched_once,
    count(*) FILTER (matches > 1) AS matched_many, sum(matches)::BIGINT AS plays
FROM (SELECT *, (SELECT count(*) FROM dim_song WHERE title = song) AS matches FROM log_events)
GROUP BY event_date
