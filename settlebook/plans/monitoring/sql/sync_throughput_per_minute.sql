SELECT date_trunc('minute', started_at) AS bucket, count(*) AS run_count,
       CAST(sum(rows_read) AS BIGINT) AS rows_read, CAST(sum(rows_written) AS BIGINT) AS rows_written,
       avg(duration_ms) AS avg_duration_ms, max(lag_seconds) AS max_lag_seconds
FROM (SELECT DISTINCT * FROM job_runs WHERE job = 'fact_sync')
GROUP BY 1
