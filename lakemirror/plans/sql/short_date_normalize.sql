-- uses: voucher_times
SELECT voucher_id, strftime(fits['no_slash short'], '%Y%m%d') AS short_text,
    fits['no_slash short']::DATE AS short_date, fits['no_hyphen short']::DATE AS hyphen_date
FROM voucher_times
