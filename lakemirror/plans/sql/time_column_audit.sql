-- uses: log_events, first_copies, cells
WITH forms AS (
    SELECT db, tbl, column_name, as_string,
        CASE
            WHEN text IS NULL THEN 'null'
            WHEN regexp_full_match(text, '[0-9]{13}') THEN 'millis'
            WHEN regexp_full_match(text, '[0-9]{10}') THEN 'seconds'
            ELSE 'other'
        END AS form
    FROM log_events JOIN first_copies USING (msg_id) JOIN cells USING (msg_id)
    WHERE contains(column_name, 'time')
)
SELECT db, tbl, column_name,
    count(*) FILTER (form = 'null') AS null_values, count(*) FILTER (form = 'millis') AS millis_values,
    count(*) FILTER (form = 'seconds') AS seconds_values, count(*) FILTER (form = 'other') AS other_values,
    min(as_string) FILTER (form = 'millis') AS earliest, max(as_string) FILTER (form = 'millis') AS latest,
    millis_values > 0 AND seconds_values + other_values > 0 AS mixed
FROM forms GROUP BY db, tbl, column_name
