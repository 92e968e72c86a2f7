WITH limited AS (
    SELECT a.id AS account_id, g.id AS legacy_account_id, per_tx_limit, daily_limit, monthly_limit
    FROM accounts a JOIN legacy_accounts g USING (institution_code, account_number)
    JOIN account_limits l ON l.account_id = g.id
    QUALIFY g.id = max(g.id) OVER (PARTITION BY a.id)
), sent AS (
    SELECT *, CAST(created_at AS DATE) AS day, date_trunc('month', created_at) AS month,
           sum(amount) OVER (PARTITION BY account_id, day) AS day_amount,
           sum(amount) OVER (PARTITION BY account_id, month) AS month_amount
    FROM limited JOIN payments ON source_account_id = account_id
    WHERE status = 'settled' AND amount > 0
)
SELECT account_id, legacy_account_id, count(*) FILTER (amount > per_tx_limit) AS payments_over,
       count(DISTINCT day) FILTER (day_amount > daily_limit) AS days_over,
       count(DISTINCT month) FILTER (month_amount > monthly_limit) AS months_over,
       max(day_amount) AS worst_day_amount
FROM sent
GROUP BY account_id, legacy_account_id
HAVING payments_over + days_over + months_over > 0
