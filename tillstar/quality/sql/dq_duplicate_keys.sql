WITH per_key AS (
    SELECT table_name, dimension, key, count(*) AS copies, count(DISTINCT attributes) AS versions
    FROM (
        -- include: plans/natural_keys
    )
    WHERE complete
    GROUP BY ALL
), checked AS (
    SELECT unnest(['staged_sales', 'dim_' || dimension]) AS table_name, dimension
    FROM unnest(['customer', 'seller', 'product', 'store', 'supplier']) AS names(dimension)
)
SELECT table_name, dimension, coalesce(sum(copies), 0)::BIGINT AS keyed_rows, count(key) AS distinct_keys,
       count(*) FILTER (WHERE copies > 1) AS repeated_keys, count(*) FILTER (WHERE versions > 1) AS conflicting_keys,
       coalesce(max(copies), 0) AS largest_group
FROM checked LEFT JOIN per_key USING (table_name, dimension)
GROUP BY ALL
