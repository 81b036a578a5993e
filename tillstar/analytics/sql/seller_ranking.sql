WITH totals AS (
    SELECT seller_id, seller_email, seller_country, count(sale_id) AS sale_count,
           count(DISTINCT customer_id) AS customers, coalesce(sum(sale_total_price), 0) AS total_revenue
    FROM dim_seller LEFT JOIN fact_sales USING (seller_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY seller_country ORDER BY round(total_revenue, 2) DESC) AS country_rank
FROM totals
