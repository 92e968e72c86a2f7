WITH instants (t) AS (
    SELECT loaded_at FROM payment_versions UNION ALL SELECT finished_at FROM job_runs
), ticks AS (
    SELECT unnest(generate_series(date_trunc('minute', min(t) + INTERVAL 59999999 MICROSECOND),
                                  max(t) + INTERVAL 72 HOUR, INTERVAL 1 MINUTE)) AS m
    FROM instants
), last_runs AS (
    SELECT job, finished_at, arg_max(status, run_id) AS status FROM job_runs GROUP BY ALL
), job_ticks AS (
    SELECT m, unnest(['backup_source', 'backup_legacy', 'backup_analytics']) AS job FROM ticks
), holding (rule, subject, severity, m) AS (
    SELECT 'zero_volume', 'analytics', 'SEV-1', m
    FROM ticks ASOF LEFT JOIN payment_versions ON m >= loaded_at
    WHERE isodow(m) <= 5 AND hour(m) * 60 + minute(m) > 490 AND hour(m) < 18
      AND (loaded_at >= m - INTERVAL 10 MINUTE) IS NOT TRUE
    UNION ALL
    SELECT 'backup', j.job, 'SEV-2', m
    FROM job_ticks j
    ASOF LEFT JOIN last_runs r ON j.job = r.job AND m >= r.finished_at
    ASOF LEFT JOIN (FROM job_runs WHERE status = 'ok') good ON j.job = good.job AND m >= good.finished_at
    WHERE r.status = 'error' OR (good.finished_at >= m - INTERVAL 24 HOUR) IS NOT TRUE
), stretches AS (
    SELECT *, epoch(m) - 60 * row_number() OVER (PARTITION BY rule, subject ORDER BY m) AS stretch FROM holding
)
SELECT rule, subject, min(m) AS fired_at,
       nullif(max(m), (SELECT max(m) FROM ticks)) + INTERVAL 1 MINUTE AS resolved_at, severity
FROM stretches
GROUP BY rule, subject, severity, stretch
