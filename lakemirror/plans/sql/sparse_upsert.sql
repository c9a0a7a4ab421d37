-- uses: row_changes, cells
SELECT image['shop_id']::BIGINT AS shop_id, image['sku'] AS sku,
    arg_max_null(as_string, place) FILTER (column_name = 'title') AS title,
    arg_max_null(as_int, place) FILTER (column_name = 'on_hand') AS on_hand,
    arg_max_null(as_double, place) FILTER (column_name = 'price') AS price,
    arg_max_null(as_string, place) FILTER (column_name = 'shelf') AS shelf,
    arg_max_null(as_string, place) FILTER (column_name = 'check_time') AS check_time
FROM row_changes JOIN cells USING (msg_id)
WHERE name = 'shop.stock_item' AND op <> 'd' AND image['shop_id'] IS NOT NULL AND image['sku'] IS NOT NULL
GROUP BY 1, 2
