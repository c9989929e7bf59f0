SELECT * EXCLUDE (records), count(*) OVER (PARTITION BY artist_id) AS versions
FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude::DOUBLE AS latitude, artist_longitude::DOUBLE AS longitude,
        count(*) AS records
    FROM stage_songs
    WHERE artist_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY row_number() OVER (
    PARTITION BY artist_id
    ORDER BY records DESC, name NULLS LAST, location NULLS LAST, latitude NULLS LAST,
        longitude NULLS LAST
) = 1
