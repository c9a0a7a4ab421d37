-- uses: log_events, cells, source_columns
SELECT msg_id, column_name, target_type,
    CASE WHEN target_type = 'string' THEN as_string END AS text_value,
    CASE target_type WHEN 'int' THEN as_int WHEN 'bigint' THEN as_bigint END AS long_value,
    CASE
        WHEN target_type = 'double' OR (target_type = 'float' AND as_float IS NOT NULL) THEN as_double
    END AS double_value,
    CASE WHEN target_type = 'boolean' THEN as_boolean END AS bool_value,
    text IS NOT NULL AND text_value IS NULL AND long_value IS NULL AND double_value IS NULL
        AND bool_value IS NULL AS failed
FROM log_events JOIN cells USING (msg_id) JOIN source_columns USING (db, tbl, column_name)
