WITH steps AS (
    SELECT type, lag(status) OVER history AS from_status, status AS to_status,
           (epoch_us(version) - epoch_us(lag(version) OVER history)) / 1e6 AS seconds
    FROM (SELECT DISTINCT * FROM payment_versions)
    WINDOW history AS (PARTITION BY id, created_at ORDER BY version, loaded_at)
)
SELECT type, from_status, to_status, count(*) AS transitions,
       avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM steps
WHERE from_status <> to_status
GROUP BY ALL
