-- uses: keyed_events, cells, target_columns
-- Every value that a keyed event holds for a column of its final target, converted.
SELECT db, tbl, row_key, column_name, op, place,
    CASE WHEN target_type = 'string' THEN as_string END AS text_value,
    CASE target_type WHEN 'int' THEN as_int WHEN 'bigint' THEN as_bigint END AS long_value,
    CASE
        WHEN target_type = 'double' OR (target_type = 'float' AND as_float IS NOT NULL) THEN as_double
    END AS double_value,
    CASE WHEN target_type = 'boolean' THEN as_boolean END AS bool_value
FROM keyed_events JOIN cells USING (msg_id) JOIN target_columns USING (db, tbl, column_name)
WHERE row_key IS NOT NULL AND origin <> 'stamp'
