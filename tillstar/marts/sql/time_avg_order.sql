WITH order_totals AS (
    SELECT sale_id, sale_date, sum(sale_total_price) AS total FROM fact_sales GROUP BY ALL
)
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, avg(total) AS avg_order_value
FROM order_totals
GROUP BY ALL
