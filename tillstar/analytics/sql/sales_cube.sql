WITH sales AS (
    SELECT *, year(sale_date)::INT AS year
    FROM fact_sales LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_store USING (store_id)
)
SELECT grouping(year, product_category, store_country)::INT AS rolled_up, year, product_category, store_country,
       count(*) AS sale_count, sum(sale_quantity)::BIGINT AS total_quantity, sum(sale_total_price) AS total_revenue
FROM sales
GROUP BY CUBE (year, product_category, store_country)
HAVING count(*) > 0
