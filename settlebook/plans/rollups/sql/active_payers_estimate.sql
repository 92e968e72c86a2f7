-- Without the approximate number of payers.
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, source_institution, count(*) AS tx_count
FROM payments
GROUP BY ALL
