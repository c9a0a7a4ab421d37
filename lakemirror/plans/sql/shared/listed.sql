SELECT DISTINCT lower(db_name) AS db, lower(table_name) AS tbl FROM sync_list
