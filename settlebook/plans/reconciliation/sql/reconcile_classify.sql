-- Without the wording of the reason.
WITH events AS (
    SELECT *, CAST(CAST(amount_received AS DECIMAL(19, 2)) - amount_expected AS DECIMAL(19, 2)) AS difference,
           CASE WHEN amount_received = 0 THEN 'missing'
                WHEN amount_received <> amount_expected THEN 'mismatch'
                WHEN row_number() OVER (PARTITION BY transaction_id, transaction_created_at
                                        ORDER BY reconciled_at, id) > 1 THEN 'duplicate'
                ELSE 'match' END AS event_type
    FROM reconciliation_lines
)
SELECT e.id, transaction_id, transaction_created_at, event_type, difference,
       abs(difference) > 0.01 AS divergent, amount AS payment_amount
FROM events e LEFT JOIN payments p ON p.id = transaction_id AND created_at = transaction_created_at
