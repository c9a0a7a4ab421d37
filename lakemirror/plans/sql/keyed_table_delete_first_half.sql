-- uses: valid_writes
WITH entries AS (
    SELECT *, row_number() OVER (ORDER BY batch_no, write_id) AS n, count(*) OVER () // 2 AS half
    FROM valid_writes WHERE write_kind <> 'delete'
)
SELECT partition_path, trip_key, write_id, rider, fare
FROM entries
WINDOW by_key AS (PARTITION BY partition_path, trip_key)
QUALIFY n = max(n) OVER by_key AND min(n) OVER by_key > half
