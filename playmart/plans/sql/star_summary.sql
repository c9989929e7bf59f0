-- uses: songplays, dim_user, dim_song, dim_artist, dim_time
SELECT table_name, row_count, distinct_keys,
    (row_count * len(filled) - list_sum(filled))::BIGINT AS null_values
FROM (
    SELECT 'fact_songplays', count(*), count(*), [
        count(time_id), count(start_ts), count(user_id), count(level), count(song_id),
        count(artist_id), count(session_id), count(location), count(user_agent)
    ] FROM songplays
    UNION ALL
    SELECT 'dim_user', count(*), count(DISTINCT user_id), [
        count(user_id), count(first_name), count(last_name), count(gender), count(level)
    ] FROM dim_user
    UNION ALL
    SELECT 'dim_song', count(*), count(DISTINCT song_id), [
        count(song_id), count(title), count(artist_id), count(year), count(duration)
    ] FROM dim_song
    UNION ALL
    SELECT 'dim_artist', count(*), count(DISTINCT artist_id), [
        count(artist_id), count(name), count(location), count(latitude), count(longitude)
    ] FROM dim_artist
    UNION ALL
    SELECT 'dim_time', count(*), count(DISTINCT time_id), [
        count(time_id), count(hour), count(day), count(week), count(month), count(year),
        count(weekday)
    ] FROM dim_time
) counted(table_name, row_count, distinct_keys, filled)
