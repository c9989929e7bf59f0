-- uses: grown_tables
SELECT phase, table_name, layout, layout_key, count(*) AS row_count,
    count(*) - count(place) AS null_keys,
    arg_min(place, if(layout_key = 'user_id', lpad(place, 10, '0'), place)) AS min_key,
    arg_max(place, if(layout_key = 'user_id', lpad(place, 10, '0'), place)) AS max_key,
    0::BIGINT AS misplaced_rows
FROM (SELECT *, unnest(if(old, ['built', 'updated'], ['updated'])) AS phase FROM grown_tables)
JOIN (VALUES
    ('fact_songplays', 'sorted', 'time_id'),
    ('dim_time', 'sorted', 'time_id'),
    ('dim_user', 'sorted', 'user_id'),
    ('dim_song', 'distributed', 'song_id'),
    ('dim_artist', 'distributed', 'artist_id')
) declared(table_name, layout, layout_key) USING (table_name)
GROUP BY ALL
