-- A day inside the window sees all rows; any other sees those loaded 3 days before the last load.
WITH visible AS (
    SELECT *, date_trunc('day', created_at) AS bucket, max(loaded_at) OVER () AS last_load
    FROM payment_versions
    QUALIFY loaded_at <= last_load - INTERVAL 3 DAY
         OR bucket BETWEEN last_load - INTERVAL 7 DAY AND last_load - INTERVAL 2 DAY
), state AS (
    SELECT *, CAST((epoch_us(settled_at) - epoch_us(created_at)) * 0.000001 AS DECIMAL(38, 6)) AS latency
    FROM visible
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
)
SELECT CAST(created_at AS DATE) AS day, source_institution, count(*) AS tx_count,
       count(*) FILTER (status = 'settled') AS settled_count,
       count(*) FILTER (status = 'failed') AS failed_count, sum(amount) AS total_amount,
       sum(latency) FILTER (status = 'settled') AS sum_latency_s,
       max(latency) FILTER (status = 'settled') AS max_latency_s
FROM state
GROUP BY ALL
