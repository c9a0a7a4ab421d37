-- uses: log_events, statements, listed
SELECT e.db, coalesce(e.tbl, '') AS tbl,
    CASE
        WHEN l.db IS NULL THEN 'unrouted'
        WHEN op IN ('c', 'u') THEN 'upsert'
        WHEN op = 'r' THEN 'read_ignored'
        WHEN op = 'd' THEN 'delete_ignored'
        WHEN kind = 'dml' THEN 'unsupported'
        WHEN ddl IS NULL THEN 'ddl_unreadable'
        WHEN ddl ILIKE '%alter%' AND ddl ILIKE '%table%' THEN if(ddl ILIKE '%add%', 'ddl_add', 'ddl_other')
        ELSE 'ddl_not_table'
    END AS action,
    count(*) AS messages, max(received_at) AS last_received,
    action IN ('unsupported', 'ddl_unreadable', 'ddl_other') AS alert
FROM log_events e LEFT JOIN statements USING (msg_id) LEFT JOIN listed l ON l.db = e.db AND l.tbl = e.tbl
GROUP BY 1, 2, 3
