-- The good song files as staging rows.
-- uses: delivered_song_files
SELECT * EXCLUDE (file_path) FROM delivered_song_files
