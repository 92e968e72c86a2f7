-- Without the sizes on storage.
SELECT CAST(created_at AS DATE) AS day, day < max(day) OVER () - 7 AS compacted, count(*) AS row_count,
       sum(amount) AS total_amount, count(DISTINCT (type, source_institution)) AS segments
FROM payments
GROUP BY 1
