-- uses: voucher_times
SELECT voucher_id,
    coalesce(fits['ends day'] >= fits['starts day'], false) AS end_not_before_start,
    coalesce(fits['ends short'] >= fits['starts short'], false) AS short_not_before_start,
    coalesce(expires_at > issued_at, false) AS valid_range,
    coalesce(expires_at >= issued_at, false) AS valid_or_equal
FROM voucher_times
