WITH RECURSIVE asking AS (
    FROM accounts WHERE erasure_requested_at IS NOT NULL
), identifiers AS (
    SELECT id, 'document' AS kind, regexp_replace(document, '[^0-9]', '', 'g') AS value FROM legacy_users
    UNION ALL
    SELECT id, 'email', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM legacy_users
), selves (id) AS (
    SELECT user_id FROM legacy_accounts SEMI JOIN asking USING (institution_code, account_number)
    UNION
    SELECT b.id FROM selves JOIN identifiers a USING (id) JOIN identifiers b USING (kind, value) WHERE value <> ''
), marked (table_name, subject, exposed) AS (
    SELECT 'accounts', erasure_requested_at IS NOT NULL,
           list_distinct([holder_name, holder_document]) <> ['[ANONIMIZADO-LGPD]']
    FROM accounts
    UNION ALL
    SELECT 'legacy_users', id IN (FROM selves),
           list_distinct([full_name, document, email]) <> ['[ANONIMIZADO-LGPD]']
    FROM legacy_users
    UNION ALL
    SELECT 'payments',
           (source_account_id IN (SELECT id FROM asking) OR destination_account_id IN (SELECT id FROM asking)) IS TRUE,
           list_has_any(json_keys(CASE WHEN json_valid(metadata) THEN metadata END), ['cpf', 'holder_name']) IS TRUE
    FROM payments
)
SELECT phase, table_name, count(subject) AS row_count, count(*) FILTER (subject) AS subject_rows,
       count(*) FILTER (subject AND exposed AND phase = 'before') AS exposed_subjects,
       count(*) FILTER (NOT subject AND exposed) AS exposed_others
FROM (VALUES ('before'), ('erased'), ('reloaded'), ('restored')) AS phases (phase),
     (VALUES ('accounts'), ('legacy_users'), ('payments')) AS names (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY ALL
