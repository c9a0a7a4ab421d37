-- uses: source_tables, source_columns
SELECT db, tbl, column_name, ordinal_position, target_type,
    target_type = 'string' AND NOT regexp_full_match(data_type,
        '(long)?n?varchar|n?char|date|year|time|timestamp|datetime|clob|set|enum'
        || '|(tiny|medium|long)?text|(tiny|medium|long)blob') AS unmapped,
    is_key, column_comment
FROM source_columns JOIN source_tables USING (db, tbl)
