WITH totals AS (
    SELECT source_institution, sum(amount) AS volume, count(*) AS n,
           count(*) FILTER (status = 'failed') AS failed,
           count(*) FILTER (status = 'settled') AS settled,
           sum(epoch_us(settled_at) - epoch_us(created_at)) FILTER (status = 'settled') AS micros
    FROM payments
    WHERE date_trunc('day', created_at) >= (SELECT max(created_at) FROM payments) - INTERVAL 90 DAY
    GROUP BY ALL
)
SELECT source_institution, short_name, volume,
       CAST(sign(micros) * ((abs(micros) + 50000 * settled) // (100000 * settled)) * 0.1 AS DECIMAL(20, 1))
           AS avg_latency_s,
       CAST((20000 * failed + n) // (2 * n) * 0.01 AS DECIMAL(5, 2)) AS failure_rate_pct
FROM totals LEFT JOIN institutions ON institution_code = source_institution
ORDER BY volume DESC, source_institution
LIMIT 20
