WITH confirmed AS (
    SELECT *, (SELECT min(reconciled_at) FROM reconciliation_lines
               WHERE p.status = 'pending' AND transaction_id = p.id
                 AND transaction_created_at = p.created_at AND amount_received = p.amount) AS confirmed_at
    FROM payments p
)
SELECT id, created_at, amount, CASE WHEN confirmed_at IS NULL THEN status ELSE 'settled' END AS status,
       coalesce(confirmed_at, settled_at) AS settled_at, confirmed_at IS NOT NULL AS changed
FROM confirmed
