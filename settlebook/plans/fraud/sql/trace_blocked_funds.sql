WITH RECURSIVE transfers AS (
    SELECT source_account_id AS payer, destination_account_id AS payee, created_at, amount
    FROM payments
    WHERE status = 'settled' AND amount > 0 AND payer IS NOT NULL AND payee IS NOT NULL
      AND created_at >= (SELECT max(created_at) FROM payments) - INTERVAL 7 DAY
), origins AS (
    SELECT id FROM accounts WHERE status = 'blocked'
), arrivals (account_id, arrived_at) AS (
    SELECT payee, created_at FROM transfers WHERE payer IN (FROM origins)
    UNION
    SELECT payee, created_at FROM arrivals JOIN transfers ON payer = account_id AND created_at >= arrived_at
), reached AS (
    SELECT account_id, min(arrived_at) AS reached_at
    FROM arrivals WHERE account_id NOT IN (FROM origins) GROUP BY account_id
)
SELECT account_id, reached_at, count(amount) AS onward_count, coalesce(sum(amount), 0) AS onward_amount
FROM reached LEFT JOIN transfers ON payer = account_id AND created_at >= reached_at
GROUP BY ALL
