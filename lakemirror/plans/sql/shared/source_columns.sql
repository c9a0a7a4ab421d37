-- The catalog's columns with the type that each is created with.
SELECT lower(table_schema) AS db, lower(table_name) AS tbl, lower(column_name) AS column_name,
    ordinal_position, lower(data_type) AS data_type, column_type, column_comment,
    column_key = 'PRI' AS is_key,
    CASE
        WHEN lower(data_type) IN ('tinyint', 'smallint', 'mediumint', 'int', 'integer') THEN 'int'
        WHEN lower(data_type) IN ('bigint', 'numeric', 'real') THEN 'bigint'
        WHEN lower(data_type) = 'float' THEN 'float'
        WHEN lower(data_type) IN ('decimal', 'double') THEN 'double'
        WHEN lower(data_type) IN ('bit', 'boolean') THEN 'boolean'
        ELSE 'string'
    END AS target_type
FROM catalog_columns
