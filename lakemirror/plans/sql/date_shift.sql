SELECT voucher_id,
    issued_at + INTERVAL 45 SECOND AS plus_seconds,
    issued_at - INTERVAL 90 MINUTE AS minus_minutes,
    issued_at + INTERVAL 8 HOUR AS plus_hours,
    issued_at + INTERVAL 30 DAY AS plus_days,
    issued_at - INTERVAL 1 DAY AS previous_day,
    issued_at + INTERVAL 1 DAY AS next_day
FROM vouchers
