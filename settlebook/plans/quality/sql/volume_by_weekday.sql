SELECT CAST(dayofweek(created_at) AS INTEGER) AS dow, strftime(created_at, '%a') AS weekday,
       count(*) AS tx_count
FROM payments
GROUP BY ALL
