-- uses: source_tables, source_columns
WITH pieces AS (
    SELECT *, '`' || replace(column_name, '`', '``') || '`' AS quoted,
        replace(replace(lower(coalesce(column_comment, '')), '\', '\\'), '''', '\''') AS remark
    FROM source_columns JOIN source_tables USING (db, tbl)
), lists AS (
    SELECT db, tbl, format('test.{}_{}', db, tbl) AS name,
        string_agg(format('{} {} COMMENT ''{}''', quoted, target_type, remark), ', ' ORDER BY ordinal_position)
            AS definitions,
        string_agg(quoted, ',' ORDER BY ordinal_position) FILTER (is_key) AS key_list
    FROM pieces GROUP BY db, tbl
)
SELECT db, tbl, 'DROP TABLE IF EXISTS ' || name AS drop_sql,
    format('CREATE TABLE IF NOT EXISTS {} ({}, data_update_time string, PRIMARY KEY ({}))', name, definitions, key_list)
        || format(' PARTITION BY HASH({}) PARTITIONS 16', key_list) AS create_sql
FROM lists WHERE key_list IS NOT NULL
