SELECT product_category, sum(sale_total_price) AS total_revenue, sum(sale_quantity)::BIGINT AS total_quantity
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ALL
