-- uses: keyed_events, cells, target_columns, listed
-- The value that decides each cell of the listed tables' targets.
SELECT * FROM keyed_events JOIN listed USING (db, tbl) JOIN cells USING (msg_id)
JOIN target_columns USING (db, tbl, column_name)
WHERE op IN ('c', 'u') AND row_key IS NOT NULL AND origin <> 'stamp'
QUALIFY row_number() OVER (PARTITION BY db, tbl, row_key, column_name ORDER BY place DESC) = 1
