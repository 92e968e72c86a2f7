SELECT l.id AS line_id, transaction_id, reconciled_at,
       CASE WHEN amount_received = 0 THEN 'missing' ELSE 'mismatch' END AS event_type,
       amount, type, amount_expected, amount_received,
       CAST(CAST(amount_received AS DECIMAL(19, 2)) - amount_expected AS DECIMAL(19, 2)) AS difference,
       (SELECT holder_name FROM accounts a WHERE a.id = source_account_id) AS source_holder,
       (SELECT holder_name FROM accounts a WHERE a.id = destination_account_id) AS destination_holder,
       (SELECT short_name FROM institutions WHERE institution_code = source_institution) AS source_name,
       (SELECT short_name FROM institutions WHERE institution_code = destination_institution) AS destination_name
FROM reconciliation_lines l JOIN payments p ON p.id = transaction_id AND created_at = transaction_created_at
WHERE abs(difference) > 0.01 AND created_at >= (SELECT max(created_at) FROM payments) - INTERVAL 30 DAY
ORDER BY abs(difference) DESC, line_id
LIMIT 100
