SELECT a.id AS account_id, p.id AS partner_id, user_id, full_name, balance, a.institution_code,
       institution_name, settlement_window, daily_limit, partner_name
FROM legacy_accounts a
JOIN legacy_users u ON u.id = a.user_id
JOIN account_limits l ON l.account_id = a.id AND daily_limit < balance
JOIN institutions i ON i.institution_code = a.institution_code AND i.active AND settlement_window = 'D+1'
JOIN institution_partners p ON p.institution_code = a.institution_code
WHERE a.status = 'active' AND contract_status = 'active' AND partnership_type = 'acquirer'
ORDER BY balance DESC, a.id, p.id
LIMIT 100
