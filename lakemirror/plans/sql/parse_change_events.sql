-- uses: log_events
SELECT msg_id, db, tbl, op, connector, source_name, server_id, file_no, pos, row_no, commit_ms, sent_ms,
    cardinality(before_image)::INTEGER AS before_columns,
    cardinality(after_image)::INTEGER AS after_columns,
    (len(map_values(after_image)) - list_count(map_values(after_image)))::INTEGER AS after_nulls
FROM log_events WHERE kind = 'dml'
