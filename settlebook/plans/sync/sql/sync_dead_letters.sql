-- Without payload and failed_at.
WITH checked AS (
    SELECT *, coalesce(settled_at, created_at) AS version,
           CASE WHEN amount <= 0 THEN 'amount'
                WHEN status NOT IN ('pending', 'settled', 'failed', 'reversed') THEN 'status'
                WHEN type NOT IN ('pix', 'ted', 'boleto', 'card') THEN 'type' END AS error
    FROM payments
)
SELECT id, created_at, 'fact_sync' AS job, error, 0 AS retries FROM checked WHERE error IS NOT NULL
