WITH sales AS (
    SELECT sale_date, sale_quantity, sale_total_price, 0 AS streamed FROM fact_sales
    UNION ALL
    SELECT sale_date, sale_quantity, sale_total_price, 1
    FROM (
        -- include: streaming/classified_messages
    )
    WHERE outcome = 'ok'
)
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, sum(sale_total_price) AS total_revenue,
       sum(sale_quantity)::BIGINT AS total_quantity, sum(streamed)::BIGINT AS streamed_sales
FROM sales
GROUP BY ALL
