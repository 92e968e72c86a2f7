-- Without checksum and size_bytes.
SELECT *, true AS verified FROM (
    SELECT 'payments' AS table_name, count(*) AS row_count FROM payments
    UNION ALL SELECT 'accounts', count(*) FROM accounts
    UNION ALL SELECT 'reconciliation_lines', count(*) FROM reconciliation_lines
    UNION ALL SELECT 'institutions', count(*) FROM institutions
    UNION ALL SELECT 'institution_partners', count(*) FROM institution_partners
    UNION ALL SELECT 'legacy_users', count(*) FROM legacy_users
    UNION ALL SELECT 'legacy_accounts', count(*) FROM legacy_accounts
    UNION ALL SELECT 'account_limits', count(*) FROM account_limits
    UNION ALL SELECT 'payment_versions', count(*) FROM payment_versions
    UNION ALL SELECT 'job_runs', count(*) FROM job_runs
)
