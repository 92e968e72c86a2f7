WITH hours AS (
    SELECT date_trunc('hour', (SELECT max(created_at) FROM payments)) - to_hours(n) AS bucket FROM range(1, 721) t(n)
), observed AS (
    SELECT source_institution, bucket, count(*) AS n, sum(amount) / count(*) AS mean, epoch(bucket) AS t
    FROM payments JOIN hours ON bucket = date_trunc('hour', created_at) GROUP BY ALL
), grid AS (
    SELECT source_institution, unnest((SELECT list(bucket) FROM hours)) AS bucket
    FROM (SELECT DISTINCT source_institution FROM observed)
), framed AS (
    SELECT *, last_value(mean IGNORE NULLS) OVER back AS m0, last_value(t IGNORE NULLS) OVER back AS t0,
           last_value(mean IGNORE NULLS) OVER ahead AS m1, last_value(t IGNORE NULLS) OVER ahead AS t1
    FROM grid LEFT JOIN observed USING (source_institution, bucket)
    WINDOW back AS (PARTITION BY source_institution ORDER BY bucket),
           ahead AS (PARTITION BY source_institution ORDER BY bucket DESC)
)
SELECT source_institution, bucket, coalesce(n, 0) AS tx_count, m0 AS avg_amount_locf,
       coalesce(mean, m0 + (m1 - m0) * (epoch(bucket) - t0) / (t1 - t0)) AS avg_amount_interp
FROM framed
