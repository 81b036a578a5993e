SELECT customer_id, customer_email, sum(sale_total_price) AS total_spent
FROM fact_sales LEFT JOIN dim_customer USING (customer_id)
GROUP BY customer_id, customer_email
ORDER BY round(sum(sale_total_price), 2) DESC NULLS LAST, customer_id NULLS LAST
LIMIT 10
