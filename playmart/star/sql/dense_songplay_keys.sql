-- uses: songplays
SELECT row_number() OVER (
        ORDER BY start_ts NULLS LAST, user_id NULLS LAST, session_id NULLS LAST, song_id NULLS LAST,
            artist_id NULLS LAST, level NULLS LAST, location NULLS LAST, user_agent NULLS LAST
    ) AS songplay_id, *
FROM songplays
