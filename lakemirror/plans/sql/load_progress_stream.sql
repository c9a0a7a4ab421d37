-- uses: log_events
SELECT db, tbl, op, messages, (sum(messages) OVER (PARTITION BY db, tbl))::BIGINT AS table_messages,
    last_commit_ms
FROM (
    SELECT db, coalesce(tbl, '') AS tbl, coalesce(op, 'ddl') AS op,
        count(*) AS messages, max(commit_ms) AS last_commit_ms
    FROM log_events GROUP BY 1, 2, 3
)
