WITH checked AS (
    SELECT *, coalesce(settled_at, created_at) AS version,
           CASE WHEN amount <= 0 THEN 'amount'
                WHEN status NOT IN ('pending', 'settled', 'failed', 'reversed') THEN 'status'
                WHEN type NOT IN ('pix', 'ted', 'boleto', 'card') THEN 'type' END AS error
    FROM payments
)
SELECT source_institution, error, count(*) AS letters, sum(amount) AS total_amount,
       min(created_at) AS oldest_created_at, 0 AS max_retries
FROM checked
WHERE error IS NOT NULL
GROUP BY source_institution, error
