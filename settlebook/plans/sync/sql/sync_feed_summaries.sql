WITH letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
), cleaned AS (
    SELECT id, created_at, amount, source_institution, settled_at,
           translate(trim(status, ' '), capitals, lower(capitals)) AS status,
           translate(trim(type, ' '), capitals, lower(capitals)) AS type
    FROM payments, letters
), synced AS (
    FROM cleaned
    WHERE amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
      AND type IN ('pix', 'ted', 'boleto', 'card')
), present AS (
    FROM synced
    UNION ALL
    SELECT id, created_at, amount, source_institution, settled_at, status, type
    FROM payment_versions ANTI JOIN synced USING (id, created_at)
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
)
SELECT 'daily_summary' AS rollup_name, CAST(created_at AS DATE) AS day, type, source_institution AS member,
       count(*) AS tx_count, sum(amount) AS total_amount, CAST(NULL AS DOUBLE) AS avg_settle_seconds
FROM present
GROUP BY ALL
UNION ALL
SELECT 'status_funnel', CAST(created_at AS DATE), type, status, count(*), NULL,
       avg(epoch(date_trunc('second', settled_at)) - epoch(date_trunc('second', created_at)))
FROM present
GROUP BY ALL
