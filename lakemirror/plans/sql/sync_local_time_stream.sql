-- uses: deciding_cells
SELECT db, tbl, row_key, column_name,
    CASE
        WHEN regexp_full_match(text, '[0-9]{13}')
        THEN strftime(timezone('America/New_York', to_timestamp(text::BIGINT // 1000)), '%Y-%m-%d %H:%M:%S')
        ELSE text
    END AS time_text
FROM deciding_cells WHERE target_type = 'string' AND contains(column_name, 'time') AND text IS NOT NULL
UNION
SELECT db, tbl, row_key, 'data_update_time', '2024-01-15 07:00:00' FROM deciding_cells
