SELECT run_id, CAST(row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS recency,
       job, started_at, rows_read, rows_written, lag_seconds, duration_ms, status
FROM (SELECT DISTINCT * FROM job_runs)
QUALIFY recency <= 20
