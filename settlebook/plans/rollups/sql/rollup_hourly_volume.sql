SELECT date_trunc('hour', created_at) AS bucket, type, status,
       count(*) AS tx_count, sum(amount) AS total_amount
FROM payments
GROUP BY ALL
