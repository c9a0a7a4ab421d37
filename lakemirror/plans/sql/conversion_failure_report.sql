-- uses: log_events, first_copies, cells, source_columns
SELECT db, tbl, column_name, target_type, count(*) AS checked,
    count(*) FILTER (CASE
        WHEN target_type IN ('int', 'bigint') THEN whole IS NULL
        WHEN target_type IN ('float', 'double') THEN fraction IS NULL
        WHEN target_type = 'boolean' THEN as_boolean IS NULL END) AS malformed,
    count(whole) FILTER (CASE target_type
        WHEN 'int' THEN as_int IS NULL WHEN 'bigint' THEN as_bigint IS NULL END) AS out_of_range
FROM log_events JOIN first_copies USING (msg_id) JOIN cells USING (msg_id)
JOIN source_columns USING (db, tbl, column_name)
WHERE text IS NOT NULL
GROUP BY db, tbl, column_name, target_type
HAVING malformed + out_of_range > 0
