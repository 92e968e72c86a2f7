WITH grid AS (
    SELECT date_trunc('hour', (SELECT max(created_at) FROM payments)) - to_hours(n) AS bucket FROM range(1, 49) t(n)
), observed AS (
    SELECT date_trunc('hour', created_at) AS bucket, count(*) AS n, sum(amount) AS amount,
           epoch(date_trunc('hour', created_at)) AS t
    FROM payments GROUP BY ALL
), framed AS (
    SELECT *, last_value(n IGNORE NULLS) OVER back AS n0, last_value(t IGNORE NULLS) OVER back AS t0,
           last_value(n IGNORE NULLS) OVER ahead AS n1, last_value(t IGNORE NULLS) OVER ahead AS t1
    FROM grid LEFT JOIN observed USING (bucket)
    WINDOW back AS (ORDER BY bucket), ahead AS (ORDER BY bucket DESC)
)
SELECT bucket, coalesce(n, 0) AS tx_count_zero, n0 AS tx_count_locf,
       coalesce(n, n0 + (n1 - n0) * (epoch(bucket) - t0) / (t1 - t0)) AS tx_count_interp,
       coalesce(amount, 0) AS total_amount
FROM framed
