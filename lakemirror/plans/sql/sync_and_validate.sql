-- uses: merged_txn, source_txn, row_changes
SELECT txn_id,
    CASE
        WHEN t.txn_id IS NULL THEN 'missing' WHEN s.txn_id IS NOT NULL THEN 'different'
        WHEN last_op = 'd' THEN 'ignored_delete' ELSE 'extra'
    END AS finding
FROM source_txn s FULL JOIN merged_txn t USING (txn_id)
LEFT JOIN (
    SELECT image['txn_id']::BIGINT AS txn_id, arg_max(op, place) AS last_op
    FROM row_changes WHERE name = 'pay.txn' AND op <> 'r' GROUP BY 1
) USING (txn_id)
ANTI JOIN (FROM source_txn INTERSECT SELECT * EXCLUDE (data_update_time) FROM merged_txn) USING (txn_id)
