SELECT a.id AS first_id, a.created_at AS first_created_at,
       b.id AS second_id, b.created_at AS second_created_at, amount,
       (epoch_us(b.created_at) - epoch_us(a.created_at)) / 1e6 AS gap_seconds,
       (a.source_account_id = b.source_account_id
        AND a.destination_account_id = b.destination_account_id) IS TRUE AS same_accounts
FROM payments a JOIN payments b USING (amount, source_institution, destination_institution)
WHERE (a.created_at, a.id) < (b.created_at, b.id) AND gap_seconds <= 300
