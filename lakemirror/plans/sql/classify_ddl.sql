-- uses: statements
SELECT msg_id, db, tbl, ddl,
    CASE
        WHEN ddl IS NULL THEN 'unreadable'
        WHEN ddl ILIKE '%alter%' AND ddl ILIKE '%table%' THEN if(ddl ILIKE '%add%', 'add_column', 'table_other')
        ELSE 'not_table'
    END AS ddl_class
FROM statements
