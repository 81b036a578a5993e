WITH undated AS (
    SELECT seq, payload, try_cast(payload AS JSON) AS body
    FROM (
        -- include: streaming/stream_rejects
    )
    WHERE reason = 'product_release_date'
), keyed AS (
    SELECT seq, payload,
           [regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            FOR text IN [body ->> 'product_name', body ->> 'product_category',
                         coalesce(nullif(body ->> 'product_brand', ''), 'Unknown'),
                         coalesce(nullif(body ->> 'product_color', ''), 'Unknown'),
                         coalesce(nullif(body ->> 'product_size', ''), 'Standard')]] AS key
    FROM undated
    WHERE regexp_full_match(coalesce(body ->> 'product_release_date', ''), '[\t-\r\x85\pZ]*')
)
SELECT seq, min(product_release_date) AS release_date,
       regexp_replace(payload, '\}\s*$', '') || ', "product_release_date": "' || release_date || '"}' AS payload
FROM keyed
JOIN dim_product ON key = [product_name, product_category, product_brand, product_color, product_size]
GROUP BY seq, keyed.payload
HAVING count(DISTINCT product_release_date) = 1
