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
), current_rows AS (
    SELECT * FROM payment_versions
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY version DESC, loaded_at DESC) = 1
)
SELECT p.id, p.created_at, p.version, c.status AS status_before,
       CASE WHEN c.version > p.version THEN c.status ELSE p.status END AS status_after
FROM checked p LEFT JOIN current_rows c USING (id, created_at)
WHERE error IS NULL AND EXISTS (FROM marks WHERE sync_pass = 'mutate' AND (
    p.settled_at > last_value OR p.settled_at = last_value AND p.id > last_id))
