WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
), source AS (
    SELECT id, created_at, p AS s FROM (SELECT * EXCLUDE (metadata) FROM payments) p
), target AS (
    SELECT id, created_at, c AS t FROM (SELECT * EXCLUDE (version, loaded_at) FROM current_rows) c
)
SELECT CAST(created_at AS DATE) AS day,
       count(s) AS source_rows, coalesce(sum(s.amount), 0) AS source_amount,
       count(t) AS target_rows, coalesce(sum(t.amount), 0) AS target_amount,
       count(*) FILTER (t IS NULL) AS missing_rows, count(*) FILTER (s IS NULL) AS extra_rows,
       count(*) FILTER (s IS NOT NULL AND t IS NOT NULL AND s IS DISTINCT FROM t) AS differing_rows,
       bool_and(s IS NOT DISTINCT FROM t) AS in_sync
FROM source FULL JOIN target USING (id, created_at)
GROUP BY 1
