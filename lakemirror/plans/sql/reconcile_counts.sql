-- uses: row_changes
WITH counts AS (
    SELECT 'crm' AS db, 'members' AS tbl, (SELECT count(*) FROM member_dump) AS source_rows,
        count(DISTINCT image['member_id']::BIGINT) AS target_rows
    FROM row_changes WHERE name = 'crm.members' AND op = 'r'
    UNION ALL
    SELECT 'pay', 'txn', (SELECT count(*) FROM txn_source), count(DISTINCT txn_id)
    FROM (
        SELECT txn_id FROM txn_replica
        UNION ALL
        SELECT image['txn_id']::BIGINT FROM row_changes WHERE name = 'pay.txn' AND op IN ('c', 'u')
    )
)
SELECT *, target_rows - source_rows AS difference, difference >= 0 AS complete,
    difference = 0 AS counts_equal
FROM counts
