WITH checked AS (
    SELECT *, coalesce(settled_at, created_at) AS version,
           CASE WHEN amount <= 0 THEN 'amount'
                WHEN status NOT IN ('pending', 'settled', 'failed', 'reversed') THEN 'status'
                WHEN type NOT IN ('pix', 'ted', 'boleto', 'card') THEN 'type' END AS error
    FROM payments
), current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
)
SELECT p.id, p.created_at, CASE WHEN c.status IS NULL THEN 'missing' ELSE 'stale' END AS reason,
       c.status AS old_status, p.status, p.settled_at
FROM checked p LEFT JOIN current_rows c USING (id, created_at)
WHERE error IS NULL
  AND p.created_at >= (SELECT max(created_at) FROM payments) - INTERVAL 7 DAY
  AND (c.status IS DISTINCT FROM p.status OR c.settled_at IS DISTINCT FROM p.settled_at)
