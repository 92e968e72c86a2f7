-- Without amount and loaded_at, which come from any one delivery of the change.
SELECT DISTINCT id, created_at, version, status FROM payment_versions
