-- The records whose values all fit, with those values as lists in column order.
-- uses: raw_values
SELECT source, file_path, line_no,
    list(text ORDER BY ordinal) AS t, list(number ORDER BY ordinal) AS n
FROM raw_values
GROUP BY source, file_path, line_no
HAVING count(reason) = 0
