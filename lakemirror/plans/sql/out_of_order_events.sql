-- uses: log_events
SELECT msg_id, db, tbl, msg_key, newest.place.msg_id AS newer_msg_id,
    epoch_ms(received_at) - epoch_ms(newest.received_at) AS late_ms
FROM (
    SELECT *, max({'place': place, 'received_at': received_at}) OVER (
        PARTITION BY db, tbl, msg_key ORDER BY received_at, msg_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM log_events WHERE op IN ('r', 'c', 'u', 'd') AND msg_key IS NOT NULL
)
WHERE newest IS NOT NULL
    AND [newest.place.file_no, newest.place.pos, newest.place.row_no] > [file_no, pos, row_no]
