SELECT id, created_at, amount, source_institution, destination_institution,
       lag(id) OVER lookalikes AS prev_id, lag(created_at) OVER lookalikes AS prev_created_at,
       (epoch_us(created_at) - epoch_us(prev_created_at)) / 1e6 AS gap_seconds
FROM payments
WHERE created_at >= (SELECT max(created_at) FROM payments) - INTERVAL 7 DAY
WINDOW lookalikes AS (PARTITION BY amount, source_institution, destination_institution ORDER BY created_at, id)
QUALIFY gap_seconds <= 300
