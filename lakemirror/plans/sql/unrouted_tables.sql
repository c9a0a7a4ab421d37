-- uses: log_events, listed
SELECT *, db || '_' || tbl IN (SELECT db || '_' || tbl FROM listed) AS route_clash
FROM (
    SELECT db, coalesce(tbl, '') AS tbl,
        count(*) FILTER (kind = 'dml') AS row_events, count(*) FILTER (kind = 'ddl') AS schema_events,
        min(received_at) AS first_received, max(received_at) AS last_received
    FROM log_events ANTI JOIN listed USING (db, tbl)
    GROUP BY 1, 2
)
