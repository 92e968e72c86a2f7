WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
)
SELECT source_institution, coalesce(institution_name, '') AS institution_name,
       coalesce(settlement_window, '') AS settlement_window, coalesce(i.type, '') AS institution_type,
       count(*) AS pix_tx
FROM current_rows p LEFT JOIN institutions i ON institution_code = source_institution
WHERE p.type = 'pix'
GROUP BY ALL
ORDER BY pix_tx DESC, source_institution
LIMIT 10
