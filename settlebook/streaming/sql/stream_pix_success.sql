WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
)
SELECT source_institution, date_trunc('hour', p.created_at) AS bucket,
       coalesce(institution_name, '') AS institution_name, count(*) AS tx_count,
       count(*) FILTER (status = 'settled') AS settled_count,
       count(*) FILTER (status = 'pending') AS pending_count, 100 * settled_count / tx_count AS success_pct
FROM current_rows p LEFT JOIN institutions ON institution_code = source_institution
WHERE p.type = 'pix'
GROUP BY 1, 2, 3
