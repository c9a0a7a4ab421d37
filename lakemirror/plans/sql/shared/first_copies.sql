-- uses: log_events
-- The msg_id under which each event counts when copies don't.
SELECT min(msg_id) AS msg_id
FROM log_events
GROUP BY db, tbl, file_no, pos, row_no, op, before_image, after_image
