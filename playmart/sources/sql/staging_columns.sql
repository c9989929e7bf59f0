-- The columns of both staging tables, each with its type, its width and the path that fills it.
SELECT declared.*, coalesce(listed.path, '$.' || column_name) AS path
FROM (VALUES
    ('logs', 1, 'artist', 'string', 255),
    ('logs', 2, 'auth', 'string', 60),
    ('logs', 3, 'first_name', 'string', 255),
    ('logs', 4, 'gender', 'string', 2),
    ('logs', 5, 'item_in_session', 'int', NULL),
    ('logs', 6, 'last_name', 'string', 255),
    ('logs', 7, 'length', 'float', NULL),
    ('logs', 8, 'level', 'string', 60),
    ('logs', 9, 'location', 'string', 255),
    ('logs', 10, 'method', 'string', 5),
    ('logs', 11, 'page', 'string', 255),
    ('logs', 12, 'registration', 'bigint', NULL),
    ('logs', 13, 'session_id', 'bigint', NULL),
    ('logs', 14, 'song', 'string', 255),
    ('logs', 15, 'status', 'int', NULL),
    ('logs', 16, 'ts', 'bigint', NULL),
    ('logs', 17, 'user_agent', 'string', 2048),
    ('logs', 18, 'user_id', 'string', 60),
    ('songs', 1, 'num_songs', 'int', NULL),
    ('songs', 2, 'artist_id', 'string', 60),
    ('songs', 3, 'artist_latitude', 'float', NULL),
    ('songs', 4, 'artist_longitude', 'float', NULL),
    ('songs', 5, 'artist_location', 'string', 255),
    ('songs', 6, 'artist_name', 'string', 255),
    ('songs', 7, 'song_id', 'string', 60),
    ('songs', 8, 'title', 'string', 1024),
    ('songs', 9, 'duration', 'decimal(18,0)', NULL),
    ('songs', 10, 'year', 'int', NULL)
) declared(source, ordinal, column_name, data_type, width)
LEFT JOIN (
    SELECT 'logs' AS source, row_number() OVER (ORDER BY path_no) AS ordinal,
        regexp_replace(json_path, '\[''([^'']*)''\]', '."\1"', 'g') AS path
    FROM log_paths
) listed USING (source, ordinal)
