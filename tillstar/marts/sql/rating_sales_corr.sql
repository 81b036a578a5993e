WITH sold AS (
    -- include: marts/sold_product_quality
), points AS (
    SELECT coalesce(avg_rating, 0) AS x, coalesce(total_quantity, 0) AS y FROM sold
)
SELECT CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS rating_sales_correlation
FROM points
