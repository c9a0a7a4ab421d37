-- uses: log_events, listed, listed_changes
WITH times AS (
    SELECT db, tbl, commit_ms, bool_or(is_own) AS is_own
    FROM (
        SELECT db, tbl, commit_ms, true AS is_own FROM listed_changes
        UNION ALL
        SELECT db, tbl,
            unnest((SELECT [min(commit_ms), max(commit_ms)] FROM log_events WHERE op IN ('c', 'u', 'd'))), false
        FROM listed
    )
    GROUP BY db, tbl, commit_ms
)
SELECT db, tbl, lag(commit_ms) OVER (PARTITION BY db, tbl ORDER BY commit_ms) AS from_ms,
    commit_ms AS to_ms, to_ms - from_ms AS silent_ms, NOT is_own AS ongoing
FROM times
QUALIFY silent_ms > 3 * 3600000
