SELECT CAST(hour(created_at) AS INTEGER) AS hour_of_day, count(*) AS tx_count
FROM payments
GROUP BY ALL
