-- uses: log_events
-- Row events with their table as one name and the image that holds their key.
SELECT msg_id, db || '.' || tbl AS name, tbl, op, place, commit_ms,
    if(op = 'd', before_image, after_image) AS image
FROM log_events WHERE op IN ('r', 'c', 'u', 'd')
