-- uses: row_changes, cells
SELECT image['txn_id']::BIGINT AS txn_id,
    arg_max_null(as_string, place) FILTER (column_name = 'status') AS status,
    arg_max_null(as_double, place) FILTER (column_name = 'amount') AS amount,
    bool_or(op = 'c') AS created_since,
    max(place).file_no AS file_no, max(place).pos AS pos, max(place).row_no AS row_no
FROM row_changes JOIN cells USING (msg_id)
WHERE name = 'pay.txn' AND op IN ('c', 'u') AND image['txn_id'] IS NOT NULL AND place.file_no >= 1000000
GROUP BY 1
