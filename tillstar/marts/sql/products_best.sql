-- include: marts/sold_product_quality
ORDER BY avg_rating DESC NULLS LAST, product_id NULLS LAST
LIMIT 10
