WITH checked AS (
    SELECT *, coalesce(settled_at, created_at) AS version,
           CASE WHEN amount <= 0 THEN 'amount'
                WHEN status NOT IN ('pending', 'settled', 'failed', 'reversed') THEN 'status'
                WHEN type NOT IN ('pix', 'ted', 'boleto', 'card') THEN 'type' END AS error
    FROM payments
), cleaned AS (
    SELECT id, created_at, amount,
           translate(trim(COLUMNS('^(status|type)$'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM checked WHERE error IS NOT NULL
), retried AS (
    SELECT *, CASE WHEN amount <= 0 THEN 'amount'
                   WHEN status NOT IN ('pending', 'settled', 'failed', 'reversed') THEN 'status'
                   WHEN type NOT IN ('pix', 'ted', 'boleto', 'card') THEN 'type' END AS error
    FROM cleaned
)
SELECT id, created_at, amount, status, type,
       CASE WHEN error IS NULL THEN 'recovered' ELSE 'rejected' END AS outcome, error
FROM retried
