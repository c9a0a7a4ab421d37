-- uses: source_tables, listed
SELECT t.db, t.tbl, format('test.{}_{}', t.db, t.tbl) AS target_name,
    count(*) OVER (PARTITION BY target_name) AS sharing, l.db IS NOT NULL AS listed
FROM source_tables t LEFT JOIN listed l ON l.db = t.db AND l.tbl = t.tbl
QUALIFY sharing > 1
