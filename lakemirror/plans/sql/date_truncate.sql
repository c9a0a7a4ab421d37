SELECT voucher_id,
    date_trunc('minute', issued_at) AS minute_start,
    date_trunc('hour', issued_at) AS hour_start,
    date_trunc('day', issued_at)::TIMESTAMP AS day_start,
    date_trunc('month', issued_at)::TIMESTAMP AS month_start,
    strftime(issued_at, '%Y%m01') AS first_day_short,
    strftime(issued_at, '%Y-%m-01') AS first_day_web
FROM vouchers
