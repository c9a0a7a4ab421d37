-- uses: keyed_events
SELECT db, tbl, row_key, msg_id, op, file_no, pos, row_no
FROM keyed_events WHERE op IN ('r', 'c', 'u', 'd') AND row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY db, tbl, row_key ORDER BY place DESC) = 1
