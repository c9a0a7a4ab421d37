-- uses: messages, keyed_events, listed
SELECT msg_id,
    CASE
        WHEN coalesce(replace(payload, ' ', ''), '') = '' THEN 'empty'
        WHEN m.kind = 'broken' THEN 'broken'
        WHEN m.kind = 'other' THEN 'not_event'
        WHEN m.kind = 'ddl' THEN
            CASE WHEN NOT (json_valid(history) AND regexp_matches(history, '^\s*\{')) THEN 'unreadable_ddl' END
        WHEN l.db IS NULL THEN NULL
        WHEN op NOT IN ('c', 'u', 'd', 'r') THEN 'unsupported_op'
        WHEN image IS NULL THEN 'no_image'
        WHEN key_columns IS NULL THEN 'no_table_key'
        WHEN row_key IS NULL THEN 'no_row_key'
    END AS reason,
    e.db, e.tbl
FROM messages m
LEFT JOIN keyed_events e USING (msg_id)
LEFT JOIN listed l ON l.db = e.db AND l.tbl = e.tbl
WHERE reason IS NOT NULL
