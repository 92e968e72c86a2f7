WITH marks AS (
    SELECT * FROM sync_watermarks
    QUALIFY row_number() OVER (
        PARTITION BY sync_pass ORDER BY committed_at DESC, last_value DESC, last_id DESC) = 1
), passes AS (
    SELECT sync_pass, coalesce(last_value, to_timestamp(0)) AS mark_value,
           coalesce(last_id, '00000000-0000-0000-0000-000000000000') AS mark_id, source_max
    FROM (SELECT unnest(['insert', 'mutate']) AS sync_pass,
                 unnest([max(created_at), max(settled_at)]) AS source_max FROM payments)
    LEFT JOIN marks USING (sync_pass)
)
SELECT *, greatest((epoch_us(source_max) - epoch_us(mark_value)) / 1e6, 0) AS lag_seconds,
       (SELECT count(*) FROM payments
        WHERE CASE WHEN sync_pass = 'insert' THEN created_at >= mark_value
                   ELSE settled_at > mark_value OR settled_at = mark_value AND id > mark_id END) AS rows_waiting
FROM passes
