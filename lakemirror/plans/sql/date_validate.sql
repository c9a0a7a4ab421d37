-- uses: voucher_times
SELECT voucher_id,
    map_contains(fits, 'starts short') AS valid_short,
    map_contains(fits, 'starts long') AS valid_long,
    map_contains(fits, 'no_delimiter short') AS valid_short_delimited,
    map_contains(fits, 'no_delimiter long') AS valid_long_delimited,
    coalesce(regexp_full_match(hour_text, '[0-9]+') AND try_cast(hour_text AS INTEGER) <= 23, false)
        AS valid_hour,
    coalesce(regexp_full_match(minute_text, '[0-9]+') AND try_cast(minute_text AS INTEGER) <= 59, false)
        AS valid_minute
FROM voucher_times
