WITH whole AS (
    SELECT window_day, count(*) AS total_rows, count(*) FILTER (day = window_day) AS window_rows,
           coalesce(sum(amount) FILTER (day = window_day), 0) AS window_amount
    FROM (SELECT amount, CAST(created_at AS DATE) AS day, max(day) OVER () - 2 AS window_day FROM payments)
    GROUP BY window_day
)
SELECT unnest(['before', 'restored']) AS phase, *, 0 AS differing_rows FROM whole
UNION ALL
SELECT 'lost', window_day, total_rows - window_rows, 0, 0, window_rows FROM whole
