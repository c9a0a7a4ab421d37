-- uses: row_changes, first_copies, cells
WITH steps AS (
    SELECT *, lead(commit_ms) OVER by_key AS valid_to_ms, lead(op) OVER by_key AS ended_by,
        count(*) FILTER (op <> 'd') OVER by_key AS version
    FROM row_changes JOIN first_copies USING (msg_id)
    WHERE name = 'pay.txn' AND op <> 'r' AND image['txn_id'] IS NOT NULL
    WINDOW by_key AS (PARTITION BY image['txn_id']::BIGINT ORDER BY place)
)
SELECT image['txn_id']::BIGINT AS txn_id, version, image['status'] AS status, as_double AS amount,
    commit_ms AS valid_from_ms, valid_to_ms, ended_by
FROM steps LEFT JOIN (SELECT * FROM cells WHERE column_name = 'amount') USING (msg_id)
WHERE op <> 'd'
