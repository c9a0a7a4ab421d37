-- uses: row_changes, cells
WITH alive AS (
    SELECT msg_id, place, image['shop_id']::BIGINT AS shop_id, image['sku'] AS sku
    FROM row_changes
    WHERE name = 'shop.stock_item' AND image['shop_id'] IS NOT NULL AND image['sku'] IS NOT NULL
    QUALIFY NOT bool_or(op = 'd') OVER (PARTITION BY shop_id, sku ORDER BY place DESC)
)
SELECT shop_id, sku,
    arg_max_null(as_string, place) FILTER (column_name = 'title') AS title,
    arg_max_null(as_int, place) FILTER (column_name = 'on_hand') AS on_hand,
    arg_max_null(as_double, place) FILTER (column_name = 'price') AS price,
    arg_max_null(as_string, place) FILTER (column_name = 'shelf') AS shelf,
    arg_max_null(as_string, place) FILTER (column_name = 'check_time') AS check_time
FROM alive JOIN cells USING (msg_id)
GROUP BY shop_id, sku
