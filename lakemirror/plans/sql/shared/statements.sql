-- uses: log_events
-- Schema events with their statement and the table's description after it.
SELECT msg_id, db, tbl, place,
    record ->> '$.ddl' AS ddl,
    record ->> '$.tableChanges[0].table' AS description
FROM (
    SELECT *,
        CASE WHEN json_valid(history) AND regexp_matches(history, '^\s*\{') THEN history END AS record
    FROM log_events WHERE kind = 'ddl'
)
