-- include: marts/sold_product_quality
ORDER BY avg_rating NULLS FIRST, product_id NULLS FIRST
LIMIT 10
