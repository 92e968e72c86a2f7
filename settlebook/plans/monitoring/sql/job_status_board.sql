SELECT job, count(*) AS run_count, count(*) FILTER (status = 'error') AS error_count,
       max(finished_at) FILTER (status = 'ok') AS last_ok_at,
       last(status ORDER BY started_at, run_id) AS current_status,
       last(lag_seconds ORDER BY started_at, run_id) AS current_lag_seconds,
       CAST(coalesce(sum(rows_read - rows_written) FILTER (status = 'ok'), 0) AS BIGINT) AS rows_rejected
FROM (SELECT DISTINCT * FROM job_runs)
GROUP BY job
