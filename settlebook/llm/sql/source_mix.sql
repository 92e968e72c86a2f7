-- Sizes and targets. Which documents are taken is left to the seed.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    -- The words per unit of weight if all sources that fill before this one are full.
    SELECT *, (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
              / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight, source)
), targets AS (
    SELECT source, source_size, least(weight * max(level) OVER (), 2 * source_size) AS target FROM levels
)
SELECT doc_id, size, source_size, target, sized.source
FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
