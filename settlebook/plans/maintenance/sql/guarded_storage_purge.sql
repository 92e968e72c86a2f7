WITH days AS (
    SELECT CAST(created_at AS DATE) AS day, count(*) AS n,
           count(DISTINCT (hour(created_at), type, status)) AS hourly, count(DISTINCT source_institution) AS daily,
           day < max(day) OVER () - INTERVAL 6 MONTH AS is_old, day >= max(day) OVER () - 90 AS is_recent
    FROM payments GROUP BY 1
), attempts (attempt, allowed, days_dropped, rows_dropped, raw_rows, hourly_rows, daily_rows) AS (
    SELECT 1, count(*) FILTER (is_old) = 0, 0, 0, sum(n),
           sum(hourly) FILTER (is_recent), sum(daily) FILTER (is_recent) FROM days
    UNION ALL
    SELECT 2, true, count(*) FILTER (is_old), sum(n) FILTER (is_old), sum(n) FILTER (NOT is_old),
           sum(hourly), sum(daily) FROM days
)
SELECT attempt, allowed, CAST(coalesce(COLUMNS('_dropped|_rows'), 0) AS BIGINT) FROM attempts
