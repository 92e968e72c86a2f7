SELECT CAST(created_at AS DATE) AS day, source_institution, count(*) AS tx_count,
       count(*) FILTER (status = 'settled') AS settled_count,
       count(*) FILTER (status = 'failed') AS failed_count, sum(amount) AS total_amount,
       sum(latency) FILTER (status = 'settled') AS sum_latency_s,
       max(latency) FILTER (status = 'settled') AS max_latency_s
FROM (SELECT *, CAST((epoch_us(settled_at) - epoch_us(created_at)) * 0.000001 AS DECIMAL(38, 6)) AS latency
      FROM payments)
GROUP BY ALL
