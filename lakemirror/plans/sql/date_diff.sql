SELECT voucher_id, diff_ms,
    diff_ms // 1000 AS diff_seconds, diff_ms // 60000 AS diff_minutes, diff_ms // 86400000 AS diff_days,
    if(diff_ms < 0, '0天0小时0分钟',
        format('{}天{}小时{}分钟', diff_days, diff_minutes // 60 % 24, diff_minutes % 60)) AS range_text
FROM (SELECT voucher_id, epoch_ms(expires_at) - epoch_ms(issued_at) AS diff_ms FROM vouchers)
