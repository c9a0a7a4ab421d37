-- uses: log_events
SELECT min(msg_id) AS msg_id, db, tbl, op, file_no, pos, row_no,
    count(*) AS deliveries, min(received_at) AS first_received
FROM log_events
GROUP BY db, tbl, op, file_no, pos, row_no, before_image, after_image
