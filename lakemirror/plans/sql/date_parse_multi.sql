-- uses: voucher_times
SELECT voucher_id, fits['starts ' || form_used] AS parsed_at, form_used
FROM (
    SELECT *, list_filter(['second', 'minute', 'hour', 'day', 'prefix'],
        lambda form: map_contains(fits, 'starts ' || form))[1] AS form_used
    FROM voucher_times
)
