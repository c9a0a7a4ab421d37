-- uses: row_changes, cells, additions
WITH known AS (
    SELECT * FROM cells
    WHERE column_name IN ('member_id', 'address')
        OR column_name IN (SELECT column_name FROM additions WHERE db = 'crm' AND tbl = 'members')
)
SELECT image['member_id']::BIGINT AS member_id,
    arg_max_null(as_string, place) FILTER (column_name = 'address') AS address,
    arg_max_null(as_int, place) FILTER (column_name = 'tier') AS tier,
    arg_max_null(as_string, place) FILTER (column_name = 'credit') AS credit,
    arg_max_null(as_string, place) FILTER (column_name = 'renew_time') AS renew_time,
    arg_max_null(as_double, place) FILTER (column_name = 'rating') AS rating
FROM row_changes JOIN known USING (msg_id)
WHERE name = 'crm.members' AND op IN ('c', 'u') AND image['member_id'] IS NOT NULL
GROUP BY 1
