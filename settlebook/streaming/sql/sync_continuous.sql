WITH checked AS (
    SELECT *, coalesce(settled_at, created_at) AS version,
           CASE WHEN amount <= 0 THEN 'amount'
                WHEN status NOT IN ('pending', 'settled', 'failed', 'reversed') THEN 'status'
                WHEN type NOT IN ('pix', 'ted', 'boleto', 'card') THEN 'type' END AS error
    FROM payments
)
SELECT id, created_at, CASE WHEN error IS NULL THEN 'written' ELSE 'dead_letter' END AS outcome,
       amount, status, type, CASE WHEN error IS NULL THEN version END AS version
FROM checked
