WITH fields AS (
    SELECT *, [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS f,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-4])' AS time_shape
    FROM (SELECT DISTINCT * FROM payment_files)
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '\d{1,16}\.\d\d') THEN TRY_CAST(f[1] AS DECIMAL(18, 2)) END AS amount,
           CASE WHEN regexp_full_match(f[8], time_shape) THEN TRY_CAST(f[8] AS TIMESTAMPTZ) END AS created_at,
           CASE WHEN regexp_full_match(f[9], time_shape) THEN TRY_CAST(f[9] AS TIMESTAMPTZ) END AS settled_at
    FROM fields
), offered AS (
    SELECT created_at, amount, status, type, false AS from_file FROM payments
    UNION ALL
    SELECT created_at, amount, f[2], f[3], true
    FROM typed
    WHERE len(f) = 9 AND created_at IS NOT NULL AND (settled_at IS NOT NULL OR f[9] IS NULL)
      AND f[4] IS NOT NULL AND f[5] IS NOT NULL
), judged AS (
    SELECT *, amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
                  AND type IN ('pix', 'ted', 'boleto', 'card') AS valid
    FROM offered
)
SELECT CAST(created_at AS DATE) AS day, count(*) FILTER (from_file) AS loaded_rows,
       count(*) AS fact_count, sum(amount) AS fact_amount,
       count(*) AS hourly_count, sum(amount) AS hourly_amount,
       count(*) AS daily_count, sum(amount) AS daily_amount,
       count(*) FILTER (valid) AS synced_count, coalesce(sum(amount) FILTER (valid), 0) AS synced_amount
FROM judged
WHERE valid OR NOT from_file
GROUP BY day
