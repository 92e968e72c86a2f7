-- Without the files and sizes on storage.
WITH partitions AS (
    SELECT 'payments' AS table_name, CAST(created_at AS DATE) AS partition_start, count(*) AS row_count
    FROM payments GROUP BY ALL
    UNION ALL
    SELECT 'payment_versions', CAST(date_trunc('month', created_at) AS DATE), count(*)
    FROM payment_versions GROUP BY ALL
)
SELECT *, count(*) OVER whole AS table_partitions, CAST(sum(row_count) OVER whole AS BIGINT) AS table_rows
FROM partitions
WINDOW whole AS (PARTITION BY table_name)
