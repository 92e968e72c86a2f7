SELECT institution_code, account_type, institution_name, n AS active_accounts, total_balance,
       CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01 AS DECIMAL(18, 2)) AS avg_balance
FROM (SELECT institution_code, account_type, institution_name, count(*) AS n,
             sum(balance) AS total_balance, CAST(sum(balance) * 100 AS HUGEINT) AS cents
      FROM legacy_accounts JOIN institutions USING (institution_code)
      WHERE status = 'active'
      GROUP BY ALL)
