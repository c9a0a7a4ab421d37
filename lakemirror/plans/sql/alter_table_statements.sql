-- uses: target_columns
SELECT db, tbl, count(*) AS added_columns,
    'ALTER TABLE test.' || db || '_' || tbl || ' ADD COLUMNS ('
        || string_agg('`' || replace(column_name, '`', '``') || '` ' || target_type, ', ' ORDER BY ordinal)
        || ')' AS alter_sql
FROM target_columns WHERE origin = 'added'
GROUP BY db, tbl
