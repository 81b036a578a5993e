SELECT year(sale_date)::INT AS year,
       sum(sale_total_price) AS total_revenue, sum(sale_quantity)::BIGINT AS total_quantity
FROM fact_sales
GROUP BY ALL
