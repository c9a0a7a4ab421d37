-- uses: keyed_events, listed, first_copies
WITH pairs AS (
    SELECT *, lag(msg_id) OVER by_key AS previous_msg_id, lag(op) OVER by_key AS previous_op,
        lag(after_image) OVER by_key AS left_behind
    FROM keyed_events JOIN listed USING (db, tbl) JOIN first_copies USING (msg_id)
    WHERE op IN ('r', 'c', 'u', 'd') AND row_key IS NOT NULL
    WINDOW by_key AS (PARTITION BY db, tbl, row_key ORDER BY place)
)
SELECT msg_id, db, tbl, row_key, previous_msg_id,
    CASE
        WHEN op IN ('u', 'd') AND previous_op = 'd' THEN 'missing_create'
        WHEN op = 'c' AND previous_op <> 'd' THEN 'missing_delete'
        WHEN op IN ('u', 'd') AND len(list_filter(map_entries(before_image), lambda e:
            map_contains(left_behind, e.key) AND left_behind[e.key] IS DISTINCT FROM e.value)) > 0
        THEN 'missing_update'
    END AS finding
FROM pairs WHERE finding IS NOT NULL
