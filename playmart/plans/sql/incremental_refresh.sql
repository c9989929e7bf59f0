-- uses: grown_tables
SELECT table_name, count(*) AS row_count, count(*) FILTER (NOT old) AS added,
    count(DISTINCT key) AS distinct_keys, sum(plays)::BIGINT AS plays
FROM grown_tables
GROUP BY table_name
