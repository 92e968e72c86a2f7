WITH checked AS (
    SELECT *, coalesce(settled_at, created_at) AS version,
           CASE WHEN amount <= 0 THEN 'amount'
                WHEN status NOT IN ('pending', 'settled', 'failed', 'reversed') THEN 'status'
                WHEN type NOT IN ('pix', 'ted', 'boleto', 'card') THEN 'type' END AS error
    FROM payments
)
SELECT CAST(created_at AS DATE) AS day, count(*) AS source_rows,
       count(*) FILTER (error IS NULL) AS target_rows,
       coalesce(sum(amount) FILTER (error IS NULL), 0) AS target_amount,
       count(error) AS dead_letters, CAST(0 AS BIGINT) AS last_run_rows
FROM checked
GROUP BY 1
