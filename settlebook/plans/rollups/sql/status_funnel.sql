WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
), totals AS (
    SELECT type, status, count(*) AS tx_count, count(settled_at) AS timed,
           sum(date_diff('second', created_at, settled_at)) AS total
    FROM current_rows GROUP BY ALL
)
SELECT type, status, tx_count,
       CAST(sign(total) * ((20 * abs(total) + timed) // (2 * timed)) * 0.1 AS DECIMAL(20, 1)) AS avg_settle_seconds
FROM totals
