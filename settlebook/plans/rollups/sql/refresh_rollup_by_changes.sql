WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
)
SELECT date_trunc('hour', created_at) AS bucket, type, status,
       count(*) AS tx_count, sum(amount) AS total_amount
FROM current_rows
GROUP BY ALL
