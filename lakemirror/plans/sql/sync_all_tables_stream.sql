-- uses: deciding_cells
SELECT db, tbl, row_key, column_name,
    CASE WHEN target_type = 'string' THEN as_string END AS text_value,
    CASE target_type WHEN 'int' THEN as_int WHEN 'bigint' THEN as_bigint END AS long_value,
    CASE target_type WHEN 'double' THEN as_double WHEN 'float' THEN as_float::VARCHAR::DOUBLE END AS double_value,
    CASE WHEN target_type = 'boolean' THEN as_boolean END AS bool_value
FROM deciding_cells
WHERE text_value IS NOT NULL OR long_value IS NOT NULL OR double_value IS NOT NULL OR bool_value IS NOT NULL
UNION
SELECT db, tbl, row_key, 'data_update_time', '2024-01-15 12:00:00', NULL, NULL, NULL FROM deciding_cells
