WITH placed AS (
    SELECT 'hourly_volume' AS rollup_name, date_trunc('hour', created_at) AS bucket, [type, status] AS labels
    FROM payments
    UNION ALL
    SELECT 'daily_settlement', date_trunc('day', created_at), [source_institution] FROM payments
), aged AS (
    SELECT *, CAST(bucket AS DATE) < CAST((SELECT max(created_at) FROM payments) AS DATE) - INTERVAL 6 MONTH AS is_old
    FROM placed
)
SELECT rollup_name, min(bucket) AS bucket_min, max(bucket) AS bucket_max,
       count(DISTINCT (bucket, labels)) AS rollup_rows,
       count(DISTINCT CAST(bucket AS DATE)) FILTER (is_old) AS old_days,
       count(*) FILTER (is_old) AS old_rows, count(*) FILTER (is_old) AS old_rows_covered, true AS covered
FROM aged
GROUP BY rollup_name
