SELECT CAST(created_at AS DATE) AS day, type, status, count(*) AS row_count, count(settled_at) AS timed_count,
       avg(date_diff('second', created_at, settled_at)) AS avg_settle_seconds
FROM payment_versions
GROUP BY ALL
