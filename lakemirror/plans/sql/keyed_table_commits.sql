-- uses: valid_writes
SELECT partition_path, trip_key, batch_no, ts, rider, driver, begin_lat, begin_lon, end_lat, end_lon, fare
FROM valid_writes WHERE write_kind <> 'delete' AND next_batch IS NULL
