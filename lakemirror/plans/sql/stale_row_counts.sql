-- uses: keyed_events, listed, source_columns
SELECT db, tbl, count(row_key) AS target_rows,
    count(*) FILTER (op = 'd') AS stale_rows,
    min(commit_ms) FILTER (op = 'd') AS oldest_delete_ms
FROM (SELECT DISTINCT db, tbl FROM source_columns JOIN listed USING (db, tbl) WHERE is_key)
LEFT JOIN (
    SELECT * FROM keyed_events WHERE op IN ('c', 'u', 'd') AND row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY db, tbl, row_key ORDER BY place DESC) = 1
        AND bool_or(op <> 'd') OVER (PARTITION BY db, tbl, row_key)
) USING (db, tbl)
GROUP BY db, tbl
