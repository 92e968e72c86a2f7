SELECT DISTINCT run_id, started_at, lag_seconds, rows_read, rows_written
FROM job_runs
WHERE job = 'fact_sync' AND status = 'ok'
