-- uses: source_tables, source_columns, additions
-- Every claim to a column of a keyed table's target, with its turn among the others.
WITH targets AS (
    SELECT DISTINCT db, tbl FROM source_columns JOIN source_tables USING (db, tbl) WHERE is_key
), candidates AS (
    SELECT db, tbl, column_name, target_type, is_key, 'catalog' AS origin, [1, ordinal_position] AS turn
    FROM source_columns
    UNION ALL
    SELECT db, tbl, 'data_update_time', 'string', false, 'stamp', [2] FROM targets
    UNION ALL
    SELECT db, tbl, column_name,
        CASE
            WHEN core IN ('tinyint', 'smallint', 'mediumint', 'int', 'integer', 'byte') THEN 'int'
            WHEN core IN ('bigint', 'long') THEN 'bigint'
            WHEN core IN ('decimal', 'float', 'double') THEN 'double'
            ELSE 'string'
        END,
        false, 'added', [3, place.file_no, place.pos, place.row_no, msg_id, item_no]
    FROM (SELECT *, trim(regexp_replace(type_text, 'unsigned|\([0-9]+\)', '', 'g')) AS core FROM additions)
)
SELECT * FROM candidates JOIN targets USING (db, tbl)
