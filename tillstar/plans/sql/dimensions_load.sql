WITH per_key AS (
    SELECT dimension, key, complete, count_if(staged) AS staged_rows, count_if(NOT staged) AS stored_rows
    FROM (
        -- include: plans/natural_keys
    )
    GROUP BY ALL
)
SELECT dimension, coalesce(sum(stored_rows), 0)::BIGINT AS rows_before,
       coalesce(sum(staged_rows) FILTER (WHERE NOT complete), 0)::BIGINT AS rows_without_key,
       count(*) FILTER (WHERE complete AND staged_rows > 0) AS staged_keys,
       count(*) FILTER (WHERE complete AND stored_rows = 0) AS rows_inserted,
       rows_before + rows_inserted AS rows_after
FROM unnest(['customer', 'seller', 'product', 'store', 'supplier']) AS names(dimension)
LEFT JOIN per_key USING (dimension)
GROUP BY dimension
