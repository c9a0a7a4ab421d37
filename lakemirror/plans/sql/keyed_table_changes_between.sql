-- uses: valid_writes
WITH records AS (SELECT * FROM valid_writes WHERE write_kind <> 'delete')
SELECT partition_path, trip_key,
    CASE WHEN a.write_id IS NULL THEN 'insert' WHEN b.write_id IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind,
    a.write_id AS old_write_id, b.write_id AS new_write_id, a.fare AS old_fare, b.fare AS new_fare
FROM (SELECT * FROM records WHERE batch_no <= 2 AND coalesce(next_batch > 2, true)) a
FULL JOIN (SELECT * FROM records WHERE batch_no <= 5 AND coalesce(next_batch > 5, true)) b
    USING (partition_path, trip_key)
WHERE a.write_id IS DISTINCT FROM b.write_id
