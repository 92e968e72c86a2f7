-- Positions and results are kept in hundredths of a cent, so that all arithmetic is on whole numbers.
WITH sorted AS (
    SELECT count(*) AS n, min(amount) AS min_amount, max(amount) AS max_amount,
           sum(cents) AS total, list_sort(list(cents)) AS v
    FROM (SELECT amount, CAST(CAST(amount AS DECIMAL(22, 2)) * 100 AS HUGEINT) AS cents FROM payments)
), interpolated AS (
    SELECT *, [v[p * (n - 1) // 100 + 1] * (100 - p * (n - 1) % 100)
               + coalesce(v[p * (n - 1) // 100 + 2], 0) * (p * (n - 1) % 100) FOR p IN [50, 95]] AS exact
    FROM sorted
), rounded AS (
    SELECT *, [CAST(sign(x) * ((abs(x) + 50) // 100) * 0.01 AS DECIMAL(18, 2)) FOR x IN exact] AS amounts
    FROM interpolated
)
SELECT n AS tx_count, min_amount, amounts[1] AS median_amount,
       CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) * 0.01 AS DECIMAL(18, 2)) AS avg_amount,
       amounts[2] AS p95_amount, max_amount
FROM rounded
