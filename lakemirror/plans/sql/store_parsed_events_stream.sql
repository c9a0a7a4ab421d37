-- uses: log_events
SELECT db, coalesce(tbl, '') AS tbl, received_at::DATE AS received_day,
    count(*) FILTER (kind = 'dml') AS row_events,
    count(*) FILTER (kind = 'ddl') AS schema_events,
    coalesce(sum(cardinality(after_image)), 0)::BIGINT AS written_values
FROM log_events
GROUP BY ALL
