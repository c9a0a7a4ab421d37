-- uses: voucher_times
SELECT voucher_id,
    coalesce(strftime(fits['starts short'], '%Y-%m-%d'), '') AS web_text,
    coalesce(strftime(fits['starts short'], '%Y年%m月%d日'), '') AS chinese_text,
    coalesce(strftime(fits['starts day'], '%Y%m%d'), '') AS short_text
FROM voucher_times
