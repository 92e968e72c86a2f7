WITH checked AS (
    SELECT *, coalesce(settled_at, created_at) AS version,
           CASE WHEN amount <= 0 THEN 'amount'
                WHEN status NOT IN ('pending', 'settled', 'failed', 'reversed') THEN 'status'
                WHEN type NOT IN ('pix', 'ted', 'boleto', 'card') THEN 'type' END AS error
    FROM payments
), layers (layer, row_count, tx_count, total_amount) AS (
    SELECT 'fact', count(*), count(*), sum(amount) FROM checked
    UNION ALL
    SELECT 'analytics', count(*), count(*), sum(amount) FROM checked WHERE error IS NULL
    UNION ALL
    SELECT 'dead_letters', count(*), count(*), sum(amount) FROM checked WHERE error IS NOT NULL
    UNION ALL
    SELECT 'hourly_volume', count(DISTINCT (date_trunc('hour', created_at), type, status)),
           count(*), sum(amount) FROM checked
    UNION ALL
    SELECT 'daily_settlement', count(DISTINCT (CAST(created_at AS DATE), source_institution)),
           count(*), sum(amount) FROM checked
    UNION ALL
    SELECT 'daily_summary', count(DISTINCT (CAST(created_at AS DATE), source_institution, type)),
           count(*), sum(amount) FROM checked WHERE error IS NULL
    UNION ALL
    SELECT 'status_funnel', count(DISTINCT (CAST(created_at AS DATE), type, status)),
           count(*), sum(amount) FROM checked WHERE error IS NULL
)
SELECT * REPLACE (coalesce(total_amount, 0) AS total_amount) FROM layers
