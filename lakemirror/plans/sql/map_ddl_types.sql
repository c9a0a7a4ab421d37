-- uses: source_columns
SELECT db, tbl, column_name,
    CASE
        WHEN core IN ('TINYINT', 'SMALLINT', 'MEDIUMINT', 'INT', 'INTEGER') THEN 'INT'
        WHEN core = 'BIGINT' THEN 'LONG'
        WHEN core IN ('DECIMAL', 'FLOAT', 'DOUBLE') THEN 'DOUBLE'
        WHEN core IN ('CHAR', 'VARCHAR', 'TEXT', 'TIMESTAMP', 'YEAR') THEN 'STRING'
        ELSE core
    END AS logical_type,
    CASE logical_type
        WHEN 'INT' THEN 'int' WHEN 'BYTE' THEN 'int' WHEN 'LONG' THEN 'bigint'
        WHEN 'DOUBLE' THEN 'double' ELSE 'string'
    END AS added_type,
    target_type AS created_type, added_type <> created_type AS differs
FROM (
    SELECT *, upper(trim(regexp_replace(column_type, '(?i)unsigned|\([0-9]+\)', '', 'g'))) AS core
    FROM source_columns
)
