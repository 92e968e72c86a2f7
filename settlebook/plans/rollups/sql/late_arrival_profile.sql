WITH changes AS (
    SELECT created_at, type, (epoch_us(min(loaded_at)) - epoch_us(created_at)) / 1e6 AS delay
    FROM payment_versions GROUP BY id, created_at, type, version, status
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, type, count(*) AS changes,
       count(*) FILTER (delay > 3600) AS over_1_hour,
       count(*) FILTER (delay > 3 * 86400) AS over_3_days,
       count(*) FILTER (delay > 7 * 86400) AS over_7_days, max(delay) AS max_delay_s
FROM changes
GROUP BY ALL
