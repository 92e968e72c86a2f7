WITH restored AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1 AS is_current
    FROM payment_versions
    WHERE loaded_at <= (SELECT max(loaded_at) FROM payment_versions) - INTERVAL 36 HOUR
)
SELECT CAST(created_at AS DATE) AS day, status, count(*) AS row_count, sum(amount) AS total_amount,
       max(loaded_at) AS max_loaded_at, count(*) FILTER (is_current) AS current_rows
FROM restored
GROUP BY ALL
