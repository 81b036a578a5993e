SELECT product_id, product_name, product_rating AS avg_rating,
       sum(product_reviews)::BIGINT AS total_reviews, sum(sale_quantity)::BIGINT AS total_quantity
FROM fact_sales LEFT JOIN dim_product USING (product_id)
GROUP BY ALL
