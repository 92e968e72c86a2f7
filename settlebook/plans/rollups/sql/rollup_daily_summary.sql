-- Without the approximate p95_amount.
WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
)
SELECT CAST(created_at AS DATE) AS day, source_institution, type, count(*) AS tx_count,
       sum(amount) AS total_amount, sum(amount) / count(*) AS avg_amount
FROM current_rows
GROUP BY ALL
