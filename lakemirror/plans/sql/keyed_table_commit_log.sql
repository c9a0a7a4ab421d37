-- uses: valid_writes
WITH batches AS (
    SELECT batch_no, write_kind, count(DISTINCT write_id) AS writes,
        writes - count(DISTINCT write_id) FILTER (partition_path <> '' AND trip_key <> '') AS rejected
    FROM trip_writes GROUP BY batch_no, write_kind
), named_keys AS (
    SELECT batch_no, coalesce(previous_kind <> 'delete', false) AS was_stored
    FROM valid_writes WHERE previous_batch IS DISTINCT FROM batch_no
), figures AS (
    SELECT batch_no, write_kind, writes, rejected,
        count(*) FILTER (write_kind <> 'delete' AND NOT was_stored) AS inserted,
        count(*) FILTER (write_kind <> 'delete' AND was_stored) AS updated,
        count(*) FILTER (write_kind = 'delete' AND was_stored) AS deleted,
        count(*) FILTER (write_kind = 'delete' AND NOT was_stored) AS not_found
    FROM batches LEFT JOIN named_keys USING (batch_no) GROUP BY ALL
)
SELECT *, (sum(inserted - deleted) OVER (ORDER BY batch_no))::BIGINT AS rows_after FROM figures
