-- uses: target_cells
SELECT * EXCLUDE (op, place) FROM target_cells WHERE op IN ('r', 'c', 'u')
QUALIFY row_number() OVER (PARTITION BY db, tbl, row_key, column_name ORDER BY place DESC) = 1
    AND (text_value IS NOT NULL OR long_value IS NOT NULL OR double_value IS NOT NULL OR bool_value IS NOT NULL)
