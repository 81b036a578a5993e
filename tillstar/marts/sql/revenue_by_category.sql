SELECT product_category, sum(sale_total_price) AS total_revenue
FROM fact_sales LEFT JOIN dim_product USING (product_id)
GROUP BY ALL
