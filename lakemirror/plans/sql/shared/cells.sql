-- uses: log_events
-- Every column of every `after` image, with its value under each target type.
SELECT *,
    try_cast(whole AS INTEGER) AS as_int,
    try_cast(whole AS BIGINT) AS as_bigint,
    CASE WHEN isfinite(try_cast(fraction AS FLOAT)) THEN try_cast(fraction AS FLOAT) END AS as_float,
    CASE WHEN isfinite(try_cast(fraction AS DOUBLE)) THEN try_cast(fraction AS DOUBLE) END AS as_double,
    CASE WHEN text IN ('true', 'false') THEN text = 'true' END AS as_boolean,
    CASE
        WHEN contains(column_name, 'time') AND regexp_full_match(text, '[0-9]{13}')
        THEN strftime(epoch_ms(text::BIGINT), '%Y-%m-%d %H:%M:%S')
        ELSE text
    END AS as_string
FROM (
    SELECT msg_id, entry.key AS column_name, entry.value AS text,
        CASE WHEN regexp_full_match(entry.value, '[+-]?[0-9]+') THEN entry.value END AS whole,
        CASE
            WHEN regexp_full_match(entry.value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN entry.value
        END AS fraction
    FROM (SELECT msg_id, unnest(map_entries(after_image)) AS entry FROM log_events WHERE kind = 'dml')
)
