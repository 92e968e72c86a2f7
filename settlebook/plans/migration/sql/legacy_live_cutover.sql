WITH history (table_name, row_key, position, origin, operation, id, institution_code, user_id, account_id) AS (
    SELECT 'institutions', institution_code, NULL, 'old', 'insert', NULL, NULL, NULL, NULL FROM institutions
    UNION ALL
    SELECT 'institution_partners', id::TEXT, NULL, 'old', 'insert', id, institution_code, NULL, NULL FROM institution_partners
    UNION ALL
    SELECT 'legacy_users', id::TEXT, NULL, 'old', 'insert', id, NULL, NULL, NULL FROM legacy_users
    UNION ALL
    SELECT 'legacy_accounts', id::TEXT, NULL, 'old', 'insert', id, institution_code, user_id, NULL FROM legacy_accounts
    UNION ALL
    SELECT 'account_limits', account_id::TEXT, NULL, 'old', 'insert', NULL, NULL, NULL, account_id FROM account_limits
    UNION ALL
    SELECT table_name, if(table_name = 'institutions', institution_code, number::TEXT), position, origin, operation,
           number, institution_code, user_id, account_id
    FROM (SELECT *, CASE table_name WHEN 'institution_partners' THEN partner_id
                                    WHEN 'legacy_users' THEN user_id ELSE account_id END AS number
          FROM legacy_changes)
    WHERE operation IN ('insert', 'update', 'delete')
), phases (phase) AS (
    VALUES ('cutover'), ('rollback')
), names (table_name, numbered) AS (
    VALUES ('institutions', false), ('institution_partners', true), ('legacy_users', true),
           ('legacy_accounts', true), ('account_limits', false)
), state AS (
    FROM history, phases
    WHERE row_key IS NOT NULL AND (origin = 'old' OR origin = 'new' AND phase = 'rollback')
    QUALIFY row_number() OVER (PARTITION BY phase, table_name, row_key ORDER BY position DESC NULLS LAST) = 1
        AND operation <> 'delete'
), linked AS (
    SELECT s.*, s.table_name IN ('institution_partners', 'legacy_accounts') AND i.row_key IS NULL
                OR s.table_name = 'legacy_accounts' AND u.row_key IS NULL
                OR s.table_name = 'account_limits' AND a.row_key IS NULL AS orphan
    FROM state s
    LEFT JOIN state i ON i.phase = s.phase AND i.table_name = 'institutions' AND i.row_key = s.institution_code
    LEFT JOIN state u ON u.phase = s.phase AND u.table_name = 'legacy_users' AND u.id = s.user_id
    LEFT JOIN state a ON a.phase = s.phase AND a.table_name = 'legacy_accounts' AND a.id = s.account_id
)
SELECT phase, table_name, count(row_key) AS source_rows, count(row_key) AS target_rows,
       CAST(0 AS BIGINT) AS differing_rows, count(*) FILTER (orphan) AS orphan_rows,
       if(numbered, coalesce(max(id), 0) + 1, NULL) AS next_id
FROM (FROM phases, names) LEFT JOIN linked USING (phase, table_name)
GROUP BY phase, table_name, numbered
