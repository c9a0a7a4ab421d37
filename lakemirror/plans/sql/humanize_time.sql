SELECT voucher_id,
    CASE
        WHEN ahead >= 86400 THEN ahead // 86400 || '天' WHEN ahead >= 3600 THEN ahead // 3600 || '小时'
        WHEN ahead >= 60 THEN ahead // 60 || '分钟' WHEN ahead >= 1 THEN ahead || '秒' WHEN ahead < 1 THEN '0'
    END AS left_text,
    CASE
        WHEN past > 172800 THEN
            CASE WHEN used_ms >= -62135596800000 THEN strftime(epoch_ms(used_ms), '%Y-%m-%d') END
        WHEN past > 86400 THEN '昨天' WHEN past > 3600 THEN past // 3600 || '小时前'
        WHEN past > 300 THEN past // 60 || '分钟前' WHEN past <= 300 THEN '刚刚'
    END AS passed_text
FROM (
    SELECT *, epoch_ms(TIMESTAMP '2024-01-01 00:30:00') AS as_of,
        (as_of - used_ms::HUGEINT) // 1000 AS past, (epoch_ms(expires_at) - as_of) // 1000 AS ahead
    FROM vouchers
)
