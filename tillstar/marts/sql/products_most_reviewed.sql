-- include: marts/sold_product_quality
ORDER BY total_reviews DESC NULLS LAST, product_id NULLS LAST
LIMIT 20
