-- Without the metadata text, whose spacing is free.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(metadata) THEN
                  CASE WHEN json_type(metadata) = 'OBJECT' THEN metadata END END AS object
    FROM payments
), subjects AS (
    SELECT id FROM accounts WHERE erasure_requested_at IS NOT NULL
)
SELECT id, created_at, list_has_any(json_keys(object), ['cpf', 'holder_name']) IS TRUE AS changed,
       CASE WHEN object IS NOT NULL THEN coalesce(array_to_string(
           [k FOR k IN list_sort(list_distinct(json_keys(object))) IF k NOT IN ('cpf', 'holder_name')], ','), '')
       END AS kept_keys
FROM parsed
WHERE source_account_id IN (FROM subjects) OR destination_account_id IN (FROM subjects)
