SELECT store_id, store_name, sum(sale_total_price) AS total_revenue
FROM fact_sales LEFT JOIN dim_store USING (store_id)
GROUP BY store_id, store_name
ORDER BY round(sum(sale_total_price), 2) DESC NULLS LAST, store_id NULLS LAST
LIMIT 5
