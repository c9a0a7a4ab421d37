-- uses: log_events, listed
-- The creates, updates and deletes of listed tables, copies included, with their lag.
SELECT *, epoch_ms(received_at) - commit_ms AS lag_ms
FROM log_events JOIN listed USING (db, tbl) WHERE op IN ('c', 'u', 'd')
