WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
), hours AS (
    SELECT source_institution, date_trunc('hour', created_at) AS bucket, count(*) AS tx_count,
           count(*) FILTER (status = 'failed') AS failed_count, failed_count / tx_count AS failure_rate
    FROM current_rows GROUP BY 1, 2
)
SELECT *, count(*) OVER baseline AS baseline_hours, avg(failure_rate) OVER baseline AS baseline_mean,
       stddev_samp(failure_rate) OVER baseline AS baseline_stddev
FROM hours
WINDOW baseline AS (PARTITION BY source_institution ORDER BY bucket
                    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY baseline_hours >= 6 AND failure_rate > baseline_mean + 3 * baseline_stddev + 1e-9
