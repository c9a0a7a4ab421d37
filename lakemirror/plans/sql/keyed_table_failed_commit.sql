-- uses: valid_writes
SELECT stage, partition_path, count(*) AS records, max(batch_no) AS last_batch_no,
    max(write_id) AS max_write_id
FROM (
    SELECT 'after_failure' AS stage, * FROM valid_writes WHERE batch_no < 5 AND coalesce(next_batch >= 5, true)
    UNION ALL
    SELECT 'after_recovery', * FROM valid_writes WHERE next_batch IS NULL
)
WHERE write_kind <> 'delete'
GROUP BY stage, partition_path
