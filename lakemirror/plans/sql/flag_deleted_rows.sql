-- uses: row_changes, cells
SELECT image['wallet_id']::BIGINT AS wallet_id,
    arg_max_null(as_bigint, place) FILTER (column_name = 'member_id') AS member_id,
    arg_max_null(as_bigint, place) FILTER (column_name = 'balance_cents') AS balance_cents,
    arg_max_null(as_bigint, place) FILTER (column_name = 'held_cents') AS held_cents,
    arg_max_null(as_string, place) FILTER (column_name = 'grade') AS grade,
    arg_max(op, place) = 'd' AS is_deleted,
    arg_max_null(if(op = 'd', commit_ms, NULL), place) AS deleted_ms
FROM row_changes e LEFT JOIN cells c ON c.msg_id = e.msg_id AND op <> 'd'
WHERE name = 'pay.wallet' AND image['wallet_id'] IS NOT NULL
GROUP BY 1
