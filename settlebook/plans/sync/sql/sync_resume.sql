WITH checked AS (
    SELECT *, coalesce(settled_at, created_at) AS version,
           CASE WHEN amount <= 0 THEN 'amount'
                WHEN status NOT IN ('pending', 'settled', 'failed', 'reversed') THEN 'status'
                WHEN type NOT IN ('pix', 'ted', 'boleto', 'card') THEN 'type' END AS error
    FROM payments
), marks AS (
    SELECT * FROM sync_watermarks
    QUALIFY row_number() OVER (
        PARTITION BY sync_pass ORDER BY committed_at DESC, last_value DESC, last_id DESC) = 1
), target AS (
    SELECT *, false AS appended FROM payment_versions
    UNION ALL BY NAME
    SELECT * EXCLUDE (metadata, error), true AS appended FROM checked p
    WHERE error IS NULL AND (
        NOT EXISTS (FROM marks WHERE sync_pass = 'insert' AND p.created_at < last_value)
        OR EXISTS (FROM marks WHERE sync_pass = 'mutate' AND (
            p.settled_at > last_value OR p.settled_at = last_value AND p.id > last_id)))
)
SELECT * EXCLUDE (loaded_at, appended) FROM target
QUALIFY row_number() OVER (
    PARTITION BY id, created_at ORDER BY version DESC, appended DESC, loaded_at DESC) = 1
