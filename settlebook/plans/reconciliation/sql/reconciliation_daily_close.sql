WITH confirmations AS (
    SELECT transaction_id AS id, transaction_created_at AS created_at,
           CAST(last(amount_received ORDER BY reconciled_at, l.id) AS DECIMAL(19, 2)) AS received
    FROM reconciliation_lines l GROUP BY transaction_id, transaction_created_at
)
SELECT CAST(created_at AS DATE) AS day, source_institution,
       count(*) AS settled_count, sum(amount) AS settled_amount,
       count(received) AS confirmed_count, coalesce(sum(received), 0) AS received_amount,
       count(*) FILTER (abs(received - amount) > 0.01) AS divergent_count,
       coalesce(sum(amount) FILTER (received IS NULL), 0) AS unconfirmed_amount
FROM payments LEFT JOIN confirmations USING (id, created_at)
WHERE status = 'settled'
GROUP BY ALL
