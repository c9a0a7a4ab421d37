-- uses: source_tables, source_columns
SELECT db, tbl, count(column_name)::INTEGER AS column_count,
    (count(*) FILTER (is_key))::INTEGER AS key_count,
    string_agg(column_name, ',' ORDER BY ordinal_position) FILTER (is_key) AS key_columns,
    CASE WHEN column_count = 0 THEN 'no_columns' WHEN key_count = 0 THEN 'no_key' ELSE 'ready' END AS status
FROM source_tables LEFT JOIN source_columns USING (db, tbl)
GROUP BY db, tbl
