-- uses: log_events, listed
SELECT msg_id, db, tbl, op,
    CASE
        WHEN op IN ('c', 'u') THEN 'upsert' WHEN op = 'r' THEN 'read_ignored'
        WHEN op = 'd' THEN 'delete_ignored' ELSE 'unsupported'
    END AS incremental_action,
    if(op = 'r', 'upsert', incremental_action) AS init_action,
    if(op = 'd', 'delete', init_action) AS mirror_action
FROM log_events JOIN listed USING (db, tbl) WHERE kind = 'dml'
