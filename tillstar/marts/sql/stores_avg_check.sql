WITH order_totals AS (
    SELECT sale_id, store_id, sum(sale_total_price) AS total FROM fact_sales GROUP BY ALL
)
SELECT store_id, store_name, avg(total) AS avg_check
FROM order_totals LEFT JOIN dim_store USING (store_id)
GROUP BY ALL
