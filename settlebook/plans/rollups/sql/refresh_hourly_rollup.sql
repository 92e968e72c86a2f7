-- An hour inside the window sees all rows; any other sees those loaded a day before the last load.
WITH visible AS (
    SELECT *, date_trunc('hour', created_at) AS bucket, max(loaded_at) OVER () AS last_load
    FROM payment_versions
    QUALIFY loaded_at <= last_load - INTERVAL 24 HOUR
         OR bucket BETWEEN last_load - INTERVAL 3 DAY AND last_load - INTERVAL 2 HOUR
), state AS (
    SELECT * FROM visible
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
)
SELECT bucket, type, status, count(*) AS tx_count, sum(amount) AS total_amount
FROM state
GROUP BY ALL
