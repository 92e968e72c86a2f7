SELECT id, created_at, amount, source_institution, destination_institution
FROM payments
QUALIFY created_at <= INTERVAL 300 SECOND + lag(created_at) OVER (
    PARTITION BY amount, source_institution, destination_institution ORDER BY created_at, id)
