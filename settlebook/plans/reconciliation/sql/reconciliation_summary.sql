WITH events AS (
    SELECT *, CAST(CAST(amount_received AS DECIMAL(19, 2)) - amount_expected AS DECIMAL(19, 2)) AS difference,
           CASE WHEN amount_received = 0 THEN 'missing'
                WHEN amount_received <> amount_expected THEN 'mismatch'
                WHEN row_number() OVER (PARTITION BY transaction_id, transaction_created_at
                                        ORDER BY reconciled_at, id) > 1 THEN 'duplicate'
                ELSE 'match' END AS event_type
    FROM reconciliation_lines
)
SELECT event_type, count(*) AS line_count, count(*) FILTER (abs(difference) > 0.01) AS divergent_count,
       sum(difference) AS sum_difference
FROM events
GROUP BY event_type
