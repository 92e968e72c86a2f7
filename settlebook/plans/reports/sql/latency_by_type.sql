SELECT type, n AS settled_count,
       CAST(sign(micros) * ((abs(micros) + 50000 * n) // (100000 * n)) * 0.1 AS DECIMAL(20, 1)) AS avg_latency_s
FROM (SELECT type, count(settled_at) AS n, sum(epoch_us(settled_at) - epoch_us(created_at)) AS micros
      FROM payments GROUP BY type)
