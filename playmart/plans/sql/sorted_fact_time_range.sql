-- uses: songplays
SELECT * FROM songplays WHERE time_id >= '20241230000000' AND time_id < '20250106000000'
