WITH jobs AS (
    SELECT job, max(finished_at) FILTER (status = 'ok') AS last_ok_at,
           (epoch_us((SELECT max(finished_at) FROM job_runs)) - epoch_us(last_ok_at)) / 3.6e9 AS age_hours,
           last(status ORDER BY finished_at, run_id) AS last_status
    FROM unnest(['backup_source', 'backup_legacy', 'backup_analytics']) t(job) LEFT JOIN job_runs USING (job)
    GROUP BY job
)
SELECT *, CASE WHEN last_status = 'error' THEN 'failed'
               WHEN age_hours IS NULL OR age_hours > 24 THEN 'overdue' ELSE 'ok' END AS alert
FROM jobs
