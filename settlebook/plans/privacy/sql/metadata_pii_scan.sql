WITH parsed AS (
    SELECT *, CASE WHEN json_valid(metadata) THEN
                  CASE WHEN json_type(metadata) = 'OBJECT' THEN metadata END END AS object
    FROM payments
), scanned AS (
    SELECT *, EXISTS (FROM json_tree(object) t WHERE lower(t.key) IN ('cpf', 'holder_name')) AS leaks FROM parsed
)
SELECT source_institution, count(*) AS tx_count, count(*) FILTER (object IS NULL) AS not_object,
       count(*) FILTER (leaks) AS leaking,
       count(*) FILTER (list_has_any(json_keys(object), ['cpf', 'holder_name'])) AS scrubbable,
       max(created_at) FILTER (leaks) AS last_leak_at
FROM scanned
GROUP BY source_institution
