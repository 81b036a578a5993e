SELECT product_id, product_name,
       sum(sale_quantity)::BIGINT AS total_quantity, sum(sale_total_price) AS total_revenue
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ALL
ORDER BY total_quantity DESC NULLS LAST, product_id
LIMIT 10
