WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
), hours AS (
    SELECT (epoch_us((SELECT max(created_at) FROM current_rows)) - epoch_us(created_at)) // 86400000000 AS days_ago,
           source_institution, date_trunc('hour', created_at) AS bucket,
           count(*) AS n, count(*) FILTER (status = 'settled') AS ok
    FROM current_rows WHERE type = 'pix' GROUP BY ALL
), compared AS (
    SELECT t.*, y.n AS n_before, y.ok AS ok_before,
           t.ok * y.n - y.ok * t.n AS gain, nullif(y.ok * t.n, 0) AS base
    FROM hours t LEFT JOIN hours y ON y.days_ago = 1 AND y.source_institution = t.source_institution
                                  AND y.bucket = t.bucket - INTERVAL 24 HOUR
    WHERE t.days_ago = 0
)
SELECT source_institution, bucket, coalesce(institution_name, '') AS institution_name, n AS tx_today,
       CAST((20000 * ok + n) // (2 * n) * 0.01 AS DECIMAL(5, 2)) AS success_pct_today,
       CAST((20000 * ok_before + n_before) // (2 * n_before) * 0.01 AS DECIMAL(5, 2)) AS success_pct_yesterday,
       CAST(sign(gain) * ((2000 * abs(gain) + base) // (2 * base)) * 0.1 AS DECIMAL(20, 1)) AS delta_pct
FROM compared LEFT JOIN institutions ON institution_code = source_institution
