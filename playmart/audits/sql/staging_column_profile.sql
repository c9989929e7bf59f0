WITH cells AS (
    SELECT 'stage_logs' AS table_name, *
    FROM (
        UNPIVOT (
            SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} AS '\0'
            FROM stage_logs
        ) ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'stage_songs', *
    FROM (
        UNPIVOT (
            SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} AS '\0'
            FROM stage_songs
        ) ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell.text) AS null_count,
    count(DISTINCT if(cell.type = 'FLOAT' AND cell.text = '-0.0', '0.0', cell.text))
        AS distinct_count,
    if(min(cell.type) = 'VARCHAR', count(*) FILTER (cell.text = ''), NULL) AS empty_count,
    if(min(cell.type) = 'VARCHAR', max(strlen(cell.text)), NULL)::INTEGER AS max_bytes
FROM cells
GROUP BY 1, 2
