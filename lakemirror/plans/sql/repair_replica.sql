-- uses: source_txn
SELECT s.*, if(r.txn_id IS NULL, '2024-01-15 12:00:00', r.data_update_time) AS data_update_time
FROM source_txn s LEFT JOIN (
    SELECT txn_id, data_update_time FROM txn_replica
    SEMI JOIN (FROM source_txn INTERSECT SELECT * EXCLUDE (data_update_time) FROM txn_replica) USING (txn_id)
) r ON r.txn_id = s.txn_id
