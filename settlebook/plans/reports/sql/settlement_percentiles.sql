-- Positions and results are kept in hundredths, so that all arithmetic is on whole numbers.
WITH sorted AS (
    SELECT source_institution, count(*) AS settled_count, count(settled_at) - 1 AS steps,
           list_sort(list(CAST(epoch_us(settled_at) - epoch_us(created_at) AS HUGEINT))) AS v
    FROM payments
    WHERE status = 'settled' AND created_at >= (SELECT max(created_at) FROM payments) - INTERVAL 90 DAY
    GROUP BY ALL
), interpolated AS (
    SELECT *, [v[p * steps // 100 + 1] * (100 - p * steps % 100)
               + coalesce(v[p * steps // 100 + 2], 0) * (p * steps % 100) FOR p IN [95, 99]] AS exact
    FROM sorted
), rounded AS (
    SELECT *, [CAST(sign(x) * ((abs(x) + 5000000) // 10000000) * 0.1 AS DECIMAL(20, 1)) FOR x IN exact] AS tenths
    FROM interpolated
)
SELECT source_institution, settled_count, tenths[1] AS p95_latency_s, tenths[2] AS p99_latency_s
FROM rounded
