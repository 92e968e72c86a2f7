WITH billed AS (
    SELECT CAST(date_trunc('month', p.created_at) AS DATE) AS month, source_institution, p.type,
           CASE WHEN json_valid(fee_schedule)
                THEN json_extract(fee_schedule, '$.' || replace(p.type, 'card', 'card_pct')) END AS price,
           count(*) AS tx_count, sum(amount) AS total_amount
    FROM payments p JOIN institutions ON institution_code = source_institution
    WHERE status = 'settled' AND amount > 0 AND p.type IN ('pix', 'ted', 'boleto', 'card')
    GROUP BY ALL
), priced AS (
    SELECT * EXCLUDE (price),
           CASE WHEN json_type(price) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(price AS DOUBLE) END
           * CASE WHEN type = 'card' THEN total_amount ELSE tx_count END AS fee_total
    FROM billed
)
SELECT *, fee_total * (SELECT coalesce(sum(fee_share), 0) FROM institution_partners
                       WHERE institution_code = source_institution AND contract_status = 'active') AS partner_total
FROM priced
