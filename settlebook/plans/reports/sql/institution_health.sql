WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
), totals AS (
    SELECT source_institution, count(*) AS tx_count,
           count(*) FILTER (status = 'settled') AS settled_count,
           count(*) FILTER (status = 'failed') AS failed_count
    FROM current_rows
    WHERE created_at > (SELECT max(created_at) FROM current_rows) - INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT source_institution, nullif(institution_name, '') AS institution_name,
       tx_count, settled_count, failed_count,
       CAST((20000 * settled_count + tx_count) // (2 * tx_count) * 0.0001 AS DECIMAL(5, 4)) AS success_rate,
       CAST((20000 * failed_count + tx_count) // (2 * tx_count) * 0.0001 AS DECIMAL(5, 4)) AS failure_rate
FROM totals LEFT JOIN institutions ON institution_code = source_institution
