WITH sales AS (
    SELECT sale_date, sale_quantity, sale_total_price, 0 AS added FROM fact_sales
    UNION ALL
    SELECT sale_date, sale_quantity, sale_total_price, 1 FROM staged_sales
), months AS (
    SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, sum(sale_total_price) AS total_revenue,
           sum(sale_quantity)::BIGINT AS total_quantity, sum(added)::BIGINT AS added_rows
    FROM sales
    GROUP BY ALL
), compared AS (
    SELECT *, lag(total_revenue) OVER (PARTITION BY year ORDER BY month) AS prev_revenue FROM months
)
SELECT *, CASE WHEN round(prev_revenue, 2) <> 0 THEN (total_revenue - prev_revenue) / prev_revenue END AS mom_growth
FROM compared
