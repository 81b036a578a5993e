SELECT product_id, product_name,
       avg(product_rating) AS avg_rating, sum(product_reviews)::BIGINT AS total_reviews
FROM dim_product
GROUP BY ALL
