-- The good song files as staging rows, each with its file.
-- uses: good_records
SELECT try_cast(n[1] AS INTEGER) AS num_songs, t[2] AS artist_id,
    try_cast(t[3] AS FLOAT) AS artist_latitude, try_cast(t[4] AS FLOAT) AS artist_longitude,
    t[5] AS artist_location, t[6] AS artist_name, t[7] AS song_id, t[8] AS title,
    try_cast(n[9] AS DECIMAL(18, 0)) AS duration, try_cast(n[10] AS INTEGER) AS year, file_path
FROM good_records
WHERE source = 'songs'
