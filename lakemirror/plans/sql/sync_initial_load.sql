-- uses: row_changes, cells
SELECT image['member_id']::BIGINT AS member_id,
    arg_max_null(as_string, place) FILTER (column_name = 'nick') AS nick,
    arg_max_null(as_string, place) FILTER (column_name = 'email') AS email,
    arg_max_null(as_string, place) FILTER (column_name = 'address') AS address,
    arg_max_null(as_int, place) FILTER (column_name = 'points') AS points,
    arg_max_null(as_float, place) FILTER (column_name = 'score') AS score,
    arg_max_null(as_boolean, place) FILTER (column_name = 'vip') AS vip,
    arg_max_null(as_string, place) FILTER (column_name = 'birth_time') AS birth_time,
    arg_max_null(as_int, place) FILTER (column_name = 'signup_time') AS signup_time,
    arg_max_null(as_bigint, place) FILTER (column_name = 'seen_time') AS seen_time,
    '2024-01-15 12:00:00' AS data_update_time
FROM row_changes JOIN cells USING (msg_id)
WHERE name = 'crm.members' AND op <> 'd' AND image['member_id'] IS NOT NULL
GROUP BY 1
