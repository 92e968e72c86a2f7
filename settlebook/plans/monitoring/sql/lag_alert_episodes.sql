WITH syncs AS (
    SELECT *, max(started_at) OVER () AS last_start FROM job_runs WHERE job = 'fact_sync'
), breaches AS (
    SELECT minute, last_start, max(lag_seconds) AS worst
    FROM (SELECT *, date_trunc('minute', started_at) + to_minutes(unnest(range(61))) AS minute FROM syncs)
    WHERE started_at > minute - INTERVAL 1 HOUR AND started_at <= minute AND minute <= last_start
    GROUP BY ALL
    HAVING worst > 300
), stretches AS (
    SELECT *, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS stretch FROM breaches
)
SELECT min(minute) AS pending_at, min(minute) + INTERVAL 5 MINUTE AS firing_at,
       max(minute) AS last_breach_at, max(worst) AS peak_lag_seconds,
       max(minute) = date_trunc('minute', max(last_start)) AS ongoing
FROM stretches
GROUP BY stretch
HAVING count(*) >= 6
