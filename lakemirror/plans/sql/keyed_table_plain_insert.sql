-- uses: valid_writes
SELECT write_id, batch_no, partition_path, trip_key, rider, fare,
    count(*) OVER (PARTITION BY partition_path, trip_key) AS key_records
FROM valid_writes WHERE write_kind = 'insert'
