-- Without late_count, which depends on where the batches are cut.
SELECT date_trunc('hour', created_at) AS bucket, type, status,
       count(*) AS tx_count, sum(amount) AS total_amount,
       bucket + INTERVAL 1 HOUR
           <= (SELECT max(created_at) FROM payments WHERE created_at < now()) - INTERVAL 3 DAY AS closed
FROM payments
GROUP BY bucket, type, status
