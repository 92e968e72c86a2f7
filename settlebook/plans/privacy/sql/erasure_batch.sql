WITH parsed AS (
    SELECT *, CASE WHEN json_valid(metadata) THEN
                  CASE WHEN json_type(metadata) = 'OBJECT' THEN metadata END END AS object
    FROM payments
), parties AS (
    SELECT unnest(list_distinct([source_account_id, destination_account_id])) AS id,
           CAST(created_at AS DATE) AS day, list_has_any(json_keys(object), ['cpf', 'holder_name']) AS personal
    FROM parsed
)
SELECT id AS account_id, erasure_requested_at AS requested_at, count(day) AS payments_seen,
       count(*) FILTER (personal) AS payments_scrubbed,
       count(DISTINCT day) FILTER (personal) AS days_scrubbed,
       min(day) FILTER (personal) AS first_day, max(day) FILTER (personal) AS last_day
FROM accounts LEFT JOIN parties USING (id)
WHERE erasure_requested_at IS NOT NULL
GROUP BY ALL
