WITH judged AS (
    SELECT *, CAST(created_at AS DATE) AS day, max(created_at) OVER () AS newest,
           amount > 0 AND status IN ('pending', 'settled', 'failed', 'reversed')
               AND type IN ('pix', 'ted', 'boleto', 'card') AS valid
    FROM payments
), layered AS (
    SELECT *, unnest(['hourly_volume', 'daily_settlement']
                     || if(day >= CAST(newest - INTERVAL 90 DAY AS DATE), ['fact'], [])
                     || if(valid, ['analytics', 'daily_summary', 'status_funnel'], ['dead_letters'])) AS layer
    FROM judged
)
SELECT phase, layer, day, count(*) AS tx_count, sum(amount) AS total_amount
FROM layered, (VALUES ('restored'), ('caught_up')) AS phases (phase)
WHERE phase = 'caught_up' OR created_at < newest - INTERVAL 24 HOUR
GROUP BY ALL
