-- uses: log_events, listed
SELECT db, tbl, db || '_' || tbl AS route,
    count(*) FILTER (kind = 'dml') AS row_events, count(*) FILTER (kind = 'ddl') AS schema_events
FROM listed LEFT JOIN log_events USING (db, tbl)
GROUP BY db, tbl
