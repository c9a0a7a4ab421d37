-- uses: listed_changes
SELECT db, tbl, date_trunc('hour', epoch_ms(commit_ms)) AS commit_hour, count(*) AS messages,
    count(*) FILTER (lag_ms > 180000) AS slow_messages, max(lag_ms) AS max_lag_ms,
    4 * slow_messages > count(*) AS alert
FROM listed_changes GROUP BY 1, 2, 3
