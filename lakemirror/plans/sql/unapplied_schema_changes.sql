-- uses: statements, source_columns
WITH latest AS (
    SELECT db, tbl, arg_max(description, place) AS description
    FROM statements WHERE description IS NOT NULL GROUP BY db, tbl
), described AS (
    SELECT db, tbl, lower(unnest(description ->> '$.columns[*].name')) AS column_name,
        lower(split_part(unnest(description ->> '$.columns[*].typeName'), ' ', 1)) AS current_type
    FROM latest
)
SELECT db, tbl, column_name, if(current_type IS NULL, 'gone', 'retyped') AS finding,
    data_type AS catalog_type, current_type
FROM source_columns JOIN latest USING (db, tbl) LEFT JOIN described USING (db, tbl, column_name)
WHERE current_type IS DISTINCT FROM data_type
