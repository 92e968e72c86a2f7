SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, type, status,
       count(*) AS tx_count, sum(amount) AS total_amount
FROM payments
WHERE created_at >= date_trunc('month', (SELECT max(created_at) FROM payments)) - INTERVAL 6 MONTH
GROUP BY ALL
