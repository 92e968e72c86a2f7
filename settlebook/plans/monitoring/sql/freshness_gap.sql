WITH last_run AS (
    SELECT * FROM job_runs WHERE job = 'fact_sync' ORDER BY finished_at DESC, run_id DESC LIMIT 1
), newest AS (
    SELECT (SELECT max(created_at) FROM payments) AS source_max,
           (SELECT max(created_at) FROM payment_versions) AS target_max
)
SELECT *, (epoch_us(source_max) - epoch_us(target_max)) / 1e6 AS gap_seconds,
       source_max = target_max AS converged,
       CASE WHEN target_max IS NOT NULL
            THEN (SELECT count(*) FROM payments WHERE created_at > target_max) END AS rows_behind,
       (SELECT finished_at FROM last_run) AS last_run_at, (SELECT status FROM last_run) AS last_status,
       (SELECT lag_seconds FROM last_run) AS last_lag_seconds
FROM newest
