-- Without the generated id and external_id.
WITH fields AS (
    SELECT *, [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS f,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-4])' AS time_shape
    FROM (SELECT DISTINCT * FROM payment_files)
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '\d{1,16}\.\d\d') THEN TRY_CAST(f[1] AS DECIMAL(18, 2)) END AS amount,
           CASE WHEN regexp_full_match(f[8], time_shape) THEN TRY_CAST(f[8] AS TIMESTAMPTZ) END AS created_at,
           CASE WHEN regexp_full_match(f[9], time_shape) THEN TRY_CAST(f[9] AS TIMESTAMPTZ) END AS settled_at
    FROM fields
), judged AS (
    SELECT *, CASE WHEN len(f) <> 9 THEN 'field_count'
                   WHEN (amount > 0) IS NOT TRUE THEN 'amount'
                   WHEN (f[2] IN ('pending', 'settled', 'failed', 'reversed')) IS NOT TRUE THEN 'status'
                   WHEN (f[3] IN ('pix', 'ted', 'boleto', 'card')) IS NOT TRUE THEN 'type'
                   WHEN created_at IS NULL THEN 'created_at'
                   WHEN settled_at IS NULL AND f[9] IS NOT NULL THEN 'settled_at'
                   WHEN f[4] IS NULL OR f[5] IS NULL THEN 'institution' END AS reason
    FROM typed
)
SELECT file_name, line_no, amount, 'BRL' AS currency, f[2] AS status, f[3] AS type,
       f[4] AS source_institution, f[5] AS destination_institution,
       f[6] AS source_account_id, f[7] AS destination_account_id,
       created_at, settled_at, '{}' AS metadata
FROM judged
WHERE reason IS NULL
