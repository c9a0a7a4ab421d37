SELECT voucher_id, days_apart = 0 AS is_today, days_apart = -1 AS is_yesterday, days_apart = 1 AS is_tomorrow,
    past > 3600000 AS older_than_interval,
    if(past < 0, -1, past // 86400000)::BIGINT AS days_past,
    if(ahead < 0, -1, ahead // 86400000) AS days_left
FROM (
    SELECT voucher_id, epoch_ms(TIMESTAMP '2024-01-01 00:30:00') AS as_of,
        as_of - used_ms::HUGEINT AS past, epoch_ms(expires_at) - as_of AS ahead,
        floor(used_ms / 86400000) - as_of // 86400000 AS days_apart
    FROM vouchers
)
