SELECT customer_id, customer_email, sum(sale_total_price) AS total_spent, count(*) AS orders_count,
       sum(sale_total_price) / count(*) AS avg_check
FROM fact_sales LEFT JOIN dim_customer USING (customer_id)
GROUP BY ALL
