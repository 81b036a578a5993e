WITH days AS (
    SELECT store_id, sale_date, count(*) AS sale_count, sum(coalesce(sale_total_price, 0)) AS revenue
    FROM fact_sales
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT today.store_id, today.sale_date, today.sale_count, round(today.revenue, 2) AS day_revenue,
       round(sum(earlier.revenue) FILTER (WHERE today.sale_date - earlier.sale_date < 7), 2) AS revenue_7d,
       round(sum(earlier.revenue), 2) AS revenue_28d
FROM days today
JOIN days earlier ON earlier.store_id = today.store_id AND today.sale_date - earlier.sale_date BETWEEN 0 AND 27
GROUP BY ALL
