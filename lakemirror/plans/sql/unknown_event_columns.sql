-- uses: log_events, first_copies, cells, source_columns, additions
SELECT db, tbl, column_name, count(*) AS event_count, count(text) AS values_lost,
    arg_min(msg_id, place) AS first_msg_id
FROM log_events JOIN first_copies USING (msg_id) JOIN cells USING (msg_id)
SEMI JOIN source_columns known_tables USING (db, tbl)
ANTI JOIN source_columns known_columns USING (db, tbl, column_name)
ANTI JOIN additions USING (db, tbl, column_name)
WHERE op IN ('r', 'c', 'u')
GROUP BY db, tbl, column_name
