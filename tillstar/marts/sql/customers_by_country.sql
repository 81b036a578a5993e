SELECT customer_country, count(*) AS orders_count, sum(sale_total_price) AS total_revenue
FROM fact_sales LEFT JOIN dim_customer USING (customer_id)
GROUP BY ALL
