SELECT supplier_country, sum(sale_total_price) AS total_revenue
FROM fact_sales LEFT JOIN dim_supplier USING (supplier_id)
GROUP BY ALL
