WITH instants AS (
    SELECT created_at FROM payment_versions
    UNION
    SELECT max(created_at) FROM payments HAVING max(created_at) > (SELECT max(created_at) FROM payment_versions)
), silences AS (
    SELECT created_at AS since, lead(created_at) OVER (ORDER BY created_at) AS till FROM instants
), pieces AS (
    SELECT greatest(since, day + INTERVAL 8 HOUR) AS silent_from, least(till, day + INTERVAL 18 HOUR) AS silent_until,
           (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM (SELECT *, unnest(generate_series(date_trunc('day', since), till, INTERVAL 1 DAY)) AS day FROM silences)
    WHERE isodow(day) <= 5 AND silent_seconds > 600
)
SELECT *, (SELECT count(*) FROM payments WHERE created_at > silent_from AND created_at < silent_until) AS source_rows
FROM pieces
