-- uses: valid_writes
SELECT partition_path, trip_key, batch_no, ts, rider, driver, fare
FROM valid_writes WHERE write_kind <> 'delete' AND batch_no <= 2 AND coalesce(next_batch > 2, true)
