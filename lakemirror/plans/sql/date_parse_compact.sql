-- uses: voucher_times
SELECT voucher_id, fits['starts short']::DATE AS short_date, fits['starts long'] AS long_time,
    fits['starts chinese']::DATE AS pattern_date
FROM voucher_times
