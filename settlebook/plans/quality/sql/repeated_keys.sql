WITH stored AS (
    SELECT 'payments' AS table_name, id, external_id, created_at FROM payments
    UNION ALL
    SELECT 'payment_versions', id, external_id, created_at FROM payment_versions
), held AS (
    SELECT table_name, 'id' AS key_name, count(*) AS n FROM stored GROUP BY table_name, id
    UNION ALL
    SELECT table_name, 'external_id', count(*) FROM stored GROUP BY table_name, external_id
    UNION ALL
    SELECT table_name, 'id,created_at', count(*) FROM stored GROUP BY table_name, id, created_at
    UNION ALL
    SELECT table_name, 'external_id,created_at', count(*) FROM stored GROUP BY table_name, external_id, created_at
), wanted AS (
    SELECT table_name, unnest(['id', 'external_id', 'id,created_at', 'external_id,created_at']) AS key_name
    FROM unnest(['payments', 'payment_versions']) t(table_name)
)
SELECT table_name, key_name, count(n) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows, coalesce(max(n), 0) AS max_rows
FROM wanted LEFT JOIN held USING (table_name, key_name)
GROUP BY ALL
