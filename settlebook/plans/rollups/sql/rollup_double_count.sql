WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1 AS is_current
    FROM payment_versions
)
SELECT CAST(created_at AS DATE) AS day, type, count(*) AS inserted_rows, sum(amount) AS inserted_amount,
       count(*) FILTER (is_current) AS current_rows,
       coalesce(sum(amount) FILTER (is_current), 0) AS current_amount,
       count(*) FILTER (NOT is_current) AS excess_rows,
       coalesce(sum(amount) FILTER (NOT is_current), 0) AS excess_amount
FROM ranked
GROUP BY ALL
