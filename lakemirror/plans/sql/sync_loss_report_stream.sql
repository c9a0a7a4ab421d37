-- uses: keyed_events, cells, target_cells, target_columns, statements, listed, first_copies
WITH own AS (
    SELECT * FROM keyed_events JOIN listed USING (db, tbl) SEMI JOIN target_columns USING (db, tbl)
), applied AS (
    SELECT db, tbl, place, column_name FROM own JOIN first_copies USING (msg_id) JOIN cells USING (msg_id)
    WHERE op IN ('c', 'u') AND row_key IS NOT NULL AND text IS NOT NULL
), losses AS (
    SELECT db, tbl, 'unknown_column' AS loss, column_name
    FROM applied ANTI JOIN target_columns USING (db, tbl, column_name)
    UNION ALL
    SELECT db, tbl, 'failed_conversion', column_name
    FROM applied JOIN target_cells USING (db, tbl, place, column_name)
    WHERE text_value IS NULL AND long_value IS NULL AND double_value IS NULL AND bool_value IS NULL
    UNION ALL
    SELECT db, tbl, 'unreadable_ddl', ''
    FROM statements SEMI JOIN own USING (msg_id) WHERE ddl IS NULL
    UNION ALL
    SELECT db, tbl,
        CASE
            WHEN op NOT IN ('c', 'u', 'd', 'r') THEN 'unsupported_op'
            WHEN image IS NULL THEN 'no_image'
            WHEN row_key IS NULL THEN 'no_row_key'
        END,
        ''
    FROM own WHERE kind = 'dml'
)
SELECT *, count(*) AS lost FROM losses WHERE loss IS NOT NULL GROUP BY ALL
