WITH labels AS (
    SELECT 'type' AS dimension, type AS label FROM payments
    UNION ALL
    SELECT 'status', status FROM payments
)
SELECT dimension, label, tx_count,
       CAST((20000 * tx_count + total) // (2 * total) * 0.01 AS DECIMAL(5, 2)) AS pct
FROM (SELECT dimension, label, count(*) AS tx_count, (SELECT count(*) FROM payments) AS total
      FROM labels GROUP BY dimension, label)
