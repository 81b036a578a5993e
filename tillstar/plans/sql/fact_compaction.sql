SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, count(*) AS sale_count,
       min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id,
       sum(sale_quantity)::BIGINT AS total_quantity, sum(sale_total_price) AS total_revenue
FROM fact_sales
GROUP BY ALL
