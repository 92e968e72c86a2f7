WITH current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
)
SELECT type, count(*) AS tx_count, sum(amount) AS sum_amount,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_count, sum(sum(amount)) OVER () AS total_amount,
       max(max(created_at)) OVER () AS as_of
FROM current_rows
WHERE created_at > (SELECT max(created_at) FROM current_rows) - INTERVAL 5 MINUTE
GROUP BY type
