-- uses: songplays, append_new_songplays
SELECT start_ts::DATE AS play_date, artist_id, count(*) AS plays, count(*) FILTER (is_new) AS added
FROM (SELECT *, false AS is_new FROM songplays UNION ALL SELECT *, true FROM append_new_songplays)
WHERE start_ts IS NOT NULL AND artist_id IS NOT NULL
GROUP BY ALL
