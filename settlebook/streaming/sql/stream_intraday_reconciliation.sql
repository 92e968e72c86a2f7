SELECT l.id AS line_id, transaction_id, type, amount,
       CAST(CAST(amount_received AS DECIMAL(19, 2)) - amount AS DECIMAL(19, 2)) AS difference,
       abs(difference) > 0.01 AS divergent,
       (epoch_us(reconciled_at) - epoch_us(created_at)) / 1e6 AS delay_seconds
FROM reconciliation_lines l JOIN payments p ON p.id = transaction_id AND created_at = transaction_created_at
WHERE delay_seconds BETWEEN 0 AND 86400
