WITH keyed AS (
    SELECT *, [lower(regexp_replace(part, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) FOR part IN key] AS loose
    FROM (
        -- include: plans/natural_keys
    )
), members AS (
    SELECT * FROM keyed WHERE NOT staged
), judged AS (
    SELECT dimension,
           CASE WHEN NOT complete THEN 'missing'
                WHEN EXISTS (FROM members m WHERE m.dimension = k.dimension AND m.key = k.key) THEN 'exact'
                WHEN EXISTS (FROM members m WHERE m.dimension = k.dimension AND m.loose = k.loose) THEN 'near'
                ELSE 'unknown' END AS verdict
    FROM keyed k
    WHERE staged
)
SELECT dimension, count(*) FILTER (WHERE verdict = 'missing') AS missing_key,
       count(*) FILTER (WHERE verdict = 'exact') AS matched, count(*) FILTER (WHERE verdict = 'near') AS near_miss,
       count(*) FILTER (WHERE verdict = 'unknown') AS unknown_key
FROM unnest(['customer', 'seller', 'product', 'store', 'supplier']) AS names(dimension)
LEFT JOIN judged USING (dimension)
GROUP BY ALL
