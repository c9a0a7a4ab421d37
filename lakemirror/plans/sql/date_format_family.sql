SELECT voucher_id,
    strftime(issued_at, '%Y%m%d') AS short_text,
    strftime(issued_at, '%Y%m%d%H%M%S') AS long_text,
    strftime(issued_at, '%Y-%m-%d') AS web_text,
    strftime(issued_at, '%H%M%S') AS time_text,
    strftime(issued_at, '%Y%m') AS month_text,
    strftime(issued_at, '%Y-%m-%d %H:%M:%S') AS second_text,
    strftime(issued_at, '%Y-%m-%d %H:%M:%S.%g') AS full_text,
    strftime(issued_at, '%Y年%m月%d日') AS chinese_text,
    strftime(issued_at, '%Y年%m月%d日%H:%M:%S') AS email_text,
    strftime(issued_at, '%m月%d日%H:%M') AS sms_text,
    strftime(issued_at, '%Y-%m-%d %H:%M') AS custom_text
FROM vouchers
