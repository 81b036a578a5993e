WITH totals AS (
    SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, product_category, product_id, product_name,
           sum(sale_quantity)::BIGINT AS total_quantity, sum(sale_total_price) AS total_revenue
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, product_category,
       row_number() OVER (PARTITION BY year, month, product_category
                          ORDER BY total_quantity DESC NULLS LAST, product_id)::INT AS place,
       product_id, product_name, total_quantity, total_revenue
FROM totals
QUALIFY place <= 3
