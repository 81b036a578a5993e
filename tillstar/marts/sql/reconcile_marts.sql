WITH published AS (
    SELECT 'products_top10' AS mart, product_id::VARCHAR AS key,
           product_name AS label, total_quantity AS whole, total_revenue AS amount
    FROM (
        -- include: marts/products_top10
    )
    UNION ALL SELECT 'revenue_by_category', product_category, NULL, NULL, total_revenue FROM (
        -- include: marts/revenue_by_category
    )
    UNION ALL SELECT 'product_rating_stats', product_id::VARCHAR, product_name, total_reviews, avg_rating FROM (
        -- include: marts/product_rating_stats
    )
), recomputed AS (
    SELECT 'products_top10' AS mart, product_id::VARCHAR AS key,
           product_name AS label, total_quantity AS whole, total_revenue AS amount
    FROM (
        -- include: marts/check_inner_top10
    )
    UNION ALL SELECT 'revenue_by_category', product_category, NULL, NULL, total_revenue FROM (
        -- include: marts/check_inner_category
    )
    UNION ALL
    SELECT 'product_rating_stats', product_id::VARCHAR, product_name, product_reviews, product_rating FROM dim_product
), compared AS (
    SELECT coalesce(p.mart, r.mart) AS mart, p.mart AS in_mart, r.mart AS in_check,
           p.label IS DISTINCT FROM r.label OR p.whole IS DISTINCT FROM r.whole
           OR (p.amount IS NULL) <> (r.amount IS NULL)
           OR abs(p.amount - r.amount) > 1e-9 * greatest(abs(p.amount), abs(r.amount)) AS differs
    FROM published p FULL JOIN recomputed r ON p.mart = r.mart AND p.key IS NOT DISTINCT FROM r.key
)
SELECT mart, count(in_mart) AS mart_rows, count(in_check) AS check_rows,
       count(in_mart) FILTER (WHERE in_check IS NULL) AS only_in_mart,
       count(in_check) FILTER (WHERE in_mart IS NULL) AS only_in_check,
       count(*) FILTER (WHERE in_mart = in_check AND differs) AS differing
FROM unnest(['products_top10', 'revenue_by_category', 'product_rating_stats']) AS names(mart)
LEFT JOIN compared USING (mart)
GROUP BY mart
