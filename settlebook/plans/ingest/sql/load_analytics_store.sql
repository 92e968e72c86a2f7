SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS row_count,
       sum(amount) AS total_amount, max(coalesce(settled_at, created_at)) AS max_version,
       count(DISTINCT (CAST(created_at AS DATE), source_institution, type)) AS summary_groups,
       sum(amount) AS summary_amount,
       count(DISTINCT (CAST(created_at AS DATE), type, status)) AS funnel_groups,
       count(*) AS funnel_rows
FROM payments
GROUP BY 1
