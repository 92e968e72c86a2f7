SELECT 'payments.source_account_id' AS link, id AS row_id, created_at AS row_time,
       source_account_id AS missing_value
FROM payments ANTI JOIN accounts a ON a.id = source_account_id WHERE source_account_id IS NOT NULL
UNION ALL
SELECT 'payments.destination_account_id', id, created_at, destination_account_id
FROM payments ANTI JOIN accounts a ON a.id = destination_account_id WHERE destination_account_id IS NOT NULL
UNION ALL
SELECT 'payments.source_institution', id, created_at, source_institution
FROM payments ANTI JOIN institutions ON institution_code = source_institution
UNION ALL
SELECT 'payments.destination_institution', id, created_at, destination_institution
FROM payments ANTI JOIN institutions ON institution_code = destination_institution
UNION ALL
SELECT 'accounts.institution_code', id, created_at, institution_code
FROM accounts ANTI JOIN institutions USING (institution_code)
UNION ALL
SELECT 'reconciliation_lines.transaction_id', id, transaction_created_at, transaction_id
FROM reconciliation_lines ANTI JOIN payments p ON p.id = transaction_id AND created_at = transaction_created_at
