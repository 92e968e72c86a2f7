WITH parsed AS (
    SELECT *, CASE WHEN json_valid(metadata) THEN
                  CASE WHEN json_type(metadata) = 'OBJECT' THEN metadata END END AS object
    FROM payments
), judged AS (
    SELECT *, CAST(json_extract(object, '$.incident_demo') AS VARCHAR) IS DISTINCT FROM 'true' AS stays FROM parsed
)
SELECT CAST(created_at AS DATE) AS day, count(*) AS rows_before, count(*) FILTER (NOT stays) AS rows_deleted,
       count(*) FILTER (stays) AS rows_after, count(*) FILTER (stays) AS rollup_tx_count,
       coalesce(sum(amount) FILTER (stays), 0) AS rollup_amount
FROM judged
GROUP BY 1
