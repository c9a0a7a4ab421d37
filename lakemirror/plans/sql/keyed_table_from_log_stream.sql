-- uses: row_changes, cells
WITH deciding AS (
    SELECT msg_id, tbl, image['trackcode'] AS trackcode
    FROM row_changes
    WHERE name IN ('ship.parcel_00', 'ship.parcel_01', 'ship.parcel_02') AND trackcode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tbl, trackcode ORDER BY place DESC) = 1 AND op <> 'd'
)
SELECT tbl, trackcode,
    max(as_string) FILTER (column_name = 'stage') AS stage,
    max(as_int) FILTER (column_name = 'grams') AS grams,
    max(as_int) FILTER (column_name = 'gate') AS gate,
    max(as_bigint) FILTER (column_name = 'seal') AS seal,
    max(as_string) FILTER (column_name = 'scantime') AS scantime,
    max(as_string) FILTER (column_name = 'dueday') AS dueday
FROM deciding JOIN cells USING (msg_id)
GROUP BY tbl, trackcode
