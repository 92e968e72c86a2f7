WITH checks (table_name, rows_checked, columns, counts) AS (
    SELECT 'payments', count(*), ['amount', 'status', 'type', 'settled_at'], [
        count(*) FILTER (amount <= 0),
        count(*) FILTER (status NOT IN ('pending', 'settled', 'failed', 'reversed')),
        count(*) FILTER (type NOT IN ('pix', 'ted', 'boleto', 'card')),
        count(*) FILTER ((settled_at IS NOT NULL) <> (status IN ('settled', 'reversed'))
                         OR settled_at < created_at)]
    FROM payments
    UNION ALL
    SELECT 'accounts', count(*), ['account_type', 'status'], [
        count(*) FILTER (account_type NOT IN ('checking', 'savings', 'payment')),
        count(*) FILTER (status NOT IN ('active', 'blocked', 'closed'))]
    FROM accounts
    UNION ALL
    SELECT 'legacy_accounts', count(*), ['account_type', 'status'], [
        count(*) FILTER (account_type NOT IN ('checking', 'savings', 'payment')),
        count(*) FILTER (status NOT IN ('active', 'blocked', 'closed'))]
    FROM legacy_accounts
    UNION ALL
    SELECT 'institution_partners', count(*), ['partnership_type', 'contract_status', 'fee_share'], [
        count(*) FILTER (partnership_type NOT IN ('acquirer', 'issuer', 'correspondent')),
        count(*) FILTER (contract_status NOT IN ('active', 'suspended', 'terminated')),
        count(*) FILTER (fee_share NOT BETWEEN 0 AND 1)]
    FROM institution_partners
    UNION ALL
    SELECT 'account_limits', count(*), ['daily_limit', 'monthly_limit', 'per_tx_limit'], [
        count(*) FILTER (daily_limit < 0),
        count(*) FILTER (monthly_limit < 0),
        count(*) FILTER (per_tx_limit < 0)]
    FROM account_limits
)
SELECT table_name, unnest(columns) AS column_name, rows_checked, unnest(counts) AS violations
FROM checks
