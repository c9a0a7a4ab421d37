SELECT voucher_id,
    CASE WHEN used_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(used_ms) END AS used_at,
    strftime(used_at, '%Y-%m-%d %H:%M:%S.%g') AS used_text,
    CASE
        WHEN regexp_full_match(coalesce(epoch_text, ''), '[[:space:]]*') THEN ''
        WHEN millis BETWEEN -62135596800000 AND 253402300799999
        THEN strftime(epoch_ms(millis), '%Y-%m-%d %H:%M:%S.%g')
    END AS from_text
FROM (
    SELECT *, coalesce(try_cast(regexp_extract(epoch_text, '^[+-]?[0-9]+$') AS BIGINT), 0) AS millis
    FROM vouchers
)
