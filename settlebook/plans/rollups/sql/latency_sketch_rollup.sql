-- Without the approximate percentiles.
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, source_institution,
       count(*) AS settled_count, count(DISTINCT CAST(created_at AS DATE)) AS day_count,
       max(epoch_us(settled_at) - epoch_us(created_at)) / 1e6 AS max_latency_s
FROM payments
WHERE status = 'settled' AND settled_at IS NOT NULL
GROUP BY ALL
