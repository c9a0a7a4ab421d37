-- The source's payments in target form.
SELECT txn_id, member_id, shop_id, status, try_cast(quantity AS INTEGER) AS quantity,
    amount::VARCHAR::DOUBLE AS amount,
    strftime(create_time, '%Y-%m-%d %H:%M:%S') AS create_time,
    strftime(pay_time, '%Y-%m-%d %H:%M:%S') AS pay_time,
    note
FROM txn_source
