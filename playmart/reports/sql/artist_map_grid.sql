-- uses: songplays, dim_artist
SELECT (floor(latitude / 5) * 5)::INTEGER AS cell_lat,
    (floor(longitude / 5) * 5)::INTEGER AS cell_lon,
    count(DISTINCT artist_id) AS artists, count(song_id) AS plays,
    count(DISTINCT user_id) AS listeners
FROM (
    SELECT DISTINCT ON (artist_id) artist_id, latitude, longitude
    FROM dim_artist
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    ORDER BY ALL
)
LEFT JOIN songplays USING (artist_id)
GROUP BY ALL
