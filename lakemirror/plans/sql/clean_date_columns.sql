-- uses: voucher_times
SELECT voucher_id,
    coalesce(fits['starts short'], fits['starts long'], fits['starts slashed'], fits['starts day'],
        fits['starts hour'], fits['starts minute'], fits['starts second'], fits['starts suffixed']) AS start_at,
    coalesce(fits['ends short'], fits['ends long'], fits['ends slashed'], fits['ends day'],
        fits['ends hour'], fits['ends minute'], fits['ends second'], fits['ends suffixed']) AS end_at,
    CASE
        WHEN coalesce(replace(start_text, ' ', '') = '' OR lower(start_text) = 'null', true) THEN 'missing'
        WHEN coalesce(replace(end_text, ' ', '') = '' OR lower(end_text) = 'null', true) THEN 'missing'
        WHEN start_at IS NULL OR end_at IS NULL THEN 'unparsable'
        WHEN end_at < start_at THEN 'reversed'
        ELSE 'ok'
    END AS outcome
FROM voucher_times
