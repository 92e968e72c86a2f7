WITH days AS (
    SELECT CAST(created_at AS DATE) AS day, count(*) AS tx_count, sum(amount) AS total_amount,
           count(DISTINCT (hour(created_at), type, status)) AS hourly_rows,
           count(DISTINCT source_institution) AS daily_rows, max(day) OVER () AS today
    FROM payments GROUP BY 1
)
SELECT 'raw' AS table_name, day, tx_count AS row_count, tx_count, total_amount FROM days WHERE day >= today - 90
UNION ALL
SELECT unnest(['hourly_volume', 'daily_settlement']), day, unnest([hourly_rows, daily_rows]), tx_count, total_amount
FROM days WHERE day >= today - INTERVAL 2 YEAR
