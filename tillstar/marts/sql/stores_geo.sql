SELECT store_country, store_city, sum(sale_total_price) AS total_revenue
FROM fact_sales LEFT JOIN dim_store USING (store_id)
GROUP BY ALL
