SELECT * REPLACE (
    CASE WHEN erasure_requested_at IS NULL THEN holder_document ELSE '[ANONIMIZADO-LGPD]' END AS holder_document,
    CASE WHEN erasure_requested_at IS NULL THEN holder_name ELSE '[ANONIMIZADO-LGPD]' END AS holder_name)
FROM accounts
