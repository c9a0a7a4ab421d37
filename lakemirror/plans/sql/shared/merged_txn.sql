-- uses: row_changes, cells
-- The replica after the log's creates and updates.
WITH changed AS (
    SELECT image['txn_id']::BIGINT AS txn_id,
        arg_max([as_bigint], place) FILTER (column_name = 'member_id') AS member_id,
        arg_max([as_bigint], place) FILTER (column_name = 'shop_id') AS shop_id,
        arg_max([as_string], place) FILTER (column_name = 'status') AS status,
        arg_max([as_int], place) FILTER (column_name = 'quantity') AS quantity,
        arg_max([as_double], place) FILTER (column_name = 'amount') AS amount,
        arg_max([as_string], place) FILTER (column_name = 'create_time') AS create_time,
        arg_max([as_string], place) FILTER (column_name = 'pay_time') AS pay_time,
        arg_max([as_string], place) FILTER (column_name = 'note') AS note
    FROM row_changes JOIN cells USING (msg_id)
    WHERE name = 'pay.txn' AND op IN ('c', 'u') AND image['txn_id'] IS NOT NULL
    GROUP BY 1
)
SELECT txn_id,
    coalesce(c.member_id, [r.member_id])[1] AS member_id,
    coalesce(c.shop_id, [r.shop_id])[1] AS shop_id,
    coalesce(c.status, [r.status])[1] AS status,
    coalesce(c.quantity, [r.quantity])[1] AS quantity,
    coalesce(c.amount, [r.amount])[1] AS amount,
    coalesce(c.create_time, [r.create_time])[1] AS create_time,
    coalesce(c.pay_time, [r.pay_time])[1] AS pay_time,
    coalesce(c.note, [r.note])[1] AS note,
    if(c.txn_id IS NULL, r.data_update_time, '2024-01-15 12:00:00') AS data_update_time
FROM txn_replica r FULL JOIN changed c USING (txn_id)
