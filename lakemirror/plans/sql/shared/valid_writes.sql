-- Each valid write once, with the batch and kind of its key's writes before and after it.
SELECT *,
    lag(batch_no) OVER by_key AS previous_batch, lag(write_kind) OVER by_key AS previous_kind,
    lead(batch_no) OVER by_key AS next_batch
FROM (SELECT DISTINCT * FROM trip_writes WHERE partition_path <> '' AND trip_key <> '')
WINDOW by_key AS (PARTITION BY partition_path, trip_key ORDER BY batch_no, write_id)
