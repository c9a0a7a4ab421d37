-- For five texts of each voucher, the moment it names in each layout that prints it back exactly.
WITH texts AS (
    UNPIVOT (
        SELECT voucher_id, start_text AS starts, end_text AS ends,
            replace(start_text, '-', '') AS no_hyphen,
            translate(start_text, '-/', '') AS no_slash,
            translate(start_text, '-/: ', '') AS no_delimiter
        FROM vouchers
    ) ON COLUMNS(* EXCLUDE (voucher_id)) INTO NAME source VALUE text
), tries AS (
    SELECT voucher_id, source, text, unnest([
        {'layout': 'short', 'moment': try_strptime(text, '%Y%m%d'), 'form': '\d{8}'},
        {'layout': 'long', 'moment': try_strptime(text, '%Y%m%d%H%M%S'), 'form': '\d{14}'},
        {'layout': 'slashed', 'moment': try_strptime(text, '%Y/%m/%d'), 'form': '\d{4}/\d\d/\d\d'},
        {'layout': 'chinese', 'moment': try_strptime(text, '%Y年%m月%d日'), 'form': '\d{4}年\d\d月\d\d日'},
        {'layout': 'day', 'moment': try_strptime(text, '%Y-%m-%d'), 'form': '\d{4}-\d\d-\d\d'},
        {'layout': 'hour', 'moment': try_strptime(text, '%Y-%m-%d %H'), 'form': '\d{4}-\d\d-\d\d \d\d'},
        {'layout': 'minute', 'moment': try_strptime(text, '%Y-%m-%d %H:%M'),
            'form': '\d{4}-\d\d-\d\d \d\d:\d\d'},
        {'layout': 'second', 'moment': try_strptime(text, '%Y-%m-%d %H:%M:%S'),
            'form': '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'},
        {'layout': 'suffixed', 'moment': try_strptime(text, '%Y-%m-%d %H:%M:%S.0'),
            'form': '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.0'},
        {'layout': 'prefix', 'moment': try_strptime(text[:19], '%Y-%m-%d %H:%M:%S'),
            'form': '(?s)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\D.*'}
    ], recursive := true)
    FROM texts
)
SELECT vouchers.*, coalesce(fits, MAP {}) AS fits
FROM vouchers LEFT JOIN (
    SELECT voucher_id, map_from_entries(list((source || ' ' || layout, moment))) AS fits
    FROM tries WHERE regexp_full_match(text, form) AND year(moment) >= 1
    GROUP BY voucher_id
) USING (voucher_id)
