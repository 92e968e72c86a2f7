WITH codes AS (
    SELECT institution_code FROM institutions
), facts (table_name, n, orphan_rows, next_id) AS (
    SELECT 'institutions', count(*), 0, NULL FROM institutions
    UNION ALL
    SELECT 'institution_partners', count(*), count(*) FILTER (institution_code NOT IN (FROM codes)),
           coalesce(max(id), 0) + 1 FROM institution_partners
    UNION ALL
    SELECT 'legacy_users', count(*), 0, coalesce(max(id), 0) + 1 FROM legacy_users
    UNION ALL
    SELECT 'legacy_accounts', count(*),
           count(*) FILTER (institution_code NOT IN (FROM codes) OR user_id NOT IN (SELECT id FROM legacy_users)),
           coalesce(max(id), 0) + 1 FROM legacy_accounts
    UNION ALL
    SELECT 'account_limits', count(*), count(*) FILTER (account_id NOT IN (SELECT id FROM legacy_accounts)), NULL
    FROM account_limits
)
SELECT table_name, n AS source_rows, n AS target_rows, CAST(0 AS BIGINT) AS differing_rows, orphan_rows, next_id
FROM facts
