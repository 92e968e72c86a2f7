WITH RECURSIVE identifiers AS (
    SELECT id, 'document' AS kind, regexp_replace(document, '[^0-9]', '', 'g') AS value FROM legacy_users
    UNION ALL
    SELECT id, 'email', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM legacy_users
), links AS (
    SELECT a.id AS one, b.id AS other FROM identifiers a JOIN identifiers b USING (kind, value) WHERE value <> ''
), connected (user_id, member) AS (
    SELECT id, id FROM legacy_users
    UNION
    SELECT user_id, other FROM connected JOIN links ON one = member
)
SELECT user_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM connected
GROUP BY user_id
