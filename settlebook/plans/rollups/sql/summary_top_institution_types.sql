-- Without the approximate p95_amount.
WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
), pairs AS (
    SELECT source_institution, type, count(*) AS tx_count, sum(amount) AS total_amount,
           CAST(sum(amount) * 100 AS HUGEINT) AS cents
    FROM current_rows GROUP BY ALL
)
SELECT source_institution, p.type, coalesce(institution_name, '') AS institution_name,
       tx_count, total_amount,
       CAST(sign(cents) * ((2 * abs(cents) + tx_count) // (2 * tx_count)) * 0.01 AS DECIMAL(18, 2)) AS avg_amount
FROM pairs p LEFT JOIN institutions ON institution_code = source_institution
ORDER BY tx_count DESC, source_institution, p.type
LIMIT 10
