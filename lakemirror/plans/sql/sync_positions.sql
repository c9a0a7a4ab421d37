-- uses: log_events, listed, listed_changes
SELECT db, tbl, file_no, pos, row_no, commit_ms,
    (SELECT max(commit_ms) FROM log_events WHERE op IN ('c', 'u', 'd')) - commit_ms AS behind_ms
FROM listed LEFT JOIN listed_changes USING (db, tbl)
QUALIFY row_number() OVER (PARTITION BY db, tbl ORDER BY place DESC) = 1
