SELECT CAST(created_at AS DATE) AS day, source_institution, count(*) AS settled_count,
       quantile_cont(epoch_us(settled_at) - epoch_us(created_at), 0.95) / 1e6 AS p95_latency_s,
       quantile_cont(epoch_us(settled_at) - epoch_us(created_at), 0.99) / 1e6 AS p99_latency_s
FROM payments
WHERE status = 'settled' AND settled_at IS NOT NULL
GROUP BY ALL
