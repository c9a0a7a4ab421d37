SELECT lower(table_schema) AS db, lower(table_name) AS tbl FROM catalog_tables
