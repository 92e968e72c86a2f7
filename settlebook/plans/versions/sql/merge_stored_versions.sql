WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1 AS kept
    FROM payment_versions
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS rows_before,
       count(*) FILTER (kept) AS current_before, count(*) FILTER (kept) AS rows_after,
       count(*) FILTER (kept AND status = 'pending') AS pending_after,
       count(*) FILTER (kept AND status = 'settled') AS settled_after,
       sum(amount) FILTER (kept) AS amount_after
FROM ranked
GROUP BY 1
