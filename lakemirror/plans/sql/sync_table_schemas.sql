-- uses: listed, source_tables, source_columns
WITH known AS (
    SELECT * FROM source_columns JOIN source_tables USING (db, tbl)
), statuses AS (
    SELECT db, tbl,
        CASE bool_or(is_key) WHEN true THEN 'created' WHEN false THEN 'no_key' ELSE 'not_found' END AS status
    FROM listed LEFT JOIN known USING (db, tbl) GROUP BY db, tbl
), target AS (
    SELECT db, tbl, 'created' AS status, ordinal_position, column_name, target_type, is_key,
        lower(coalesce(column_comment, '')) AS column_comment
    FROM known WHERE column_name <> 'data_update_time'
    UNION ALL
    SELECT db, tbl, 'created', NULL, 'data_update_time', 'string', false, '' FROM listed
)
SELECT db, tbl,
    (count(column_name) OVER (PARTITION BY db, tbl ORDER BY ordinal_position NULLS LAST))::INTEGER AS ordinal,
    format('test.{}_{}', db, tbl) AS target_name, status, column_name, target_type, is_key, column_comment
FROM statuses LEFT JOIN target USING (db, tbl, status)
