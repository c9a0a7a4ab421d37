-- uses: log_events, source_columns
-- Events with their row key, which is null where they have none.
SELECT * EXCLUDE (texts),
    CASE WHEN list_count(texts) = len(texts) THEN array_to_string(texts, '|') END AS row_key
FROM (
    SELECT *, list_transform(key_columns, lambda name: image[name]) AS texts
    FROM (SELECT *, if(op = 'd', before_image, after_image) AS image FROM log_events)
    LEFT JOIN (
        SELECT db, tbl, list(column_name ORDER BY ordinal_position) AS key_columns
        FROM source_columns WHERE is_key GROUP BY db, tbl
    ) USING (db, tbl)
)
