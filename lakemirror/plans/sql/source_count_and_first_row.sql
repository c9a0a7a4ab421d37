SELECT count(*) AS source_rows, min(txn_id) AS min_key, max(txn_id) AS max_key,
    first(status ORDER BY txn_id) AS first_status, first(amount ORDER BY txn_id) AS first_amount,
    first(create_time ORDER BY txn_id) AS first_create_time
FROM txn_source
