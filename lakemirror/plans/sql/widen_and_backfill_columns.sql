-- uses: deciding_cells
WITH judged AS (
    SELECT *, try_cast(whole AS DECIMAL(20, 0)) AS as_decimal,
        CASE target_type
            WHEN 'int' THEN as_int IS NULL
            WHEN 'bigint' THEN as_bigint IS NULL
            WHEN 'float' THEN as_float IS NULL
            WHEN 'double' THEN as_double IS NULL
            WHEN 'boolean' THEN as_boolean IS NULL
            ELSE false
        END AS restored
    FROM deciding_cells WHERE text IS NOT NULL
), widened AS (
    SELECT *,
        CASE count(*) OVER own
            WHEN count(as_bigint) OVER own THEN 'bigint'
            WHEN count(as_decimal) OVER own THEN 'decimal(20,0)'
            WHEN count(as_double) OVER own THEN 'double'
            ELSE 'string'
        END AS new_type
    FROM judged WINDOW own AS (PARTITION BY db, tbl, column_name) QUALIFY bool_or(restored) OVER own
)
SELECT db, tbl, row_key, column_name, target_type AS old_type, new_type,
    CASE WHEN new_type IN ('bigint', 'decimal(20,0)') THEN as_decimal END AS whole_value,
    CASE WHEN new_type = 'double' THEN as_double END AS double_value,
    CASE WHEN new_type = 'string' THEN as_string END AS text_value,
    restored
FROM widened
