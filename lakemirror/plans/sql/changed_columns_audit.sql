-- uses: keyed_events, listed, first_copies, cells
SELECT msg_id, column_name, db, tbl, row_key, commit_ms,
    coalesce(map_contains(before_image, column_name), false) AS old_known,
    before_image[column_name] AS old_text, text AS new_text
FROM keyed_events JOIN listed USING (db, tbl) JOIN first_copies USING (msg_id) JOIN cells USING (msg_id)
WHERE op = 'u' AND row_key IS NOT NULL AND (NOT old_known OR old_text IS DISTINCT FROM new_text)
