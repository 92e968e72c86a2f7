SELECT institution_code, CAST(p.created_at AS DATE) AS day, count(*) AS tx_count,
       greatest(count(*) - max(max_tx_per_day), 0) AS over_daily_cap,
       count(*) FILTER (p.type = 'pix' AND NOT supports_pix) AS unsupported_pix,
       count(*) FILTER (NOT active) AS sent_while_inactive
FROM payments p JOIN institutions ON institution_code = source_institution
GROUP BY 1, 2
HAVING over_daily_cap + unsupported_pix + sent_while_inactive > 0
