SELECT supplier_id, supplier_name, sum(sale_total_price) AS total_revenue
FROM fact_sales LEFT JOIN dim_supplier USING (supplier_id)
GROUP BY supplier_id, supplier_name
ORDER BY round(sum(sale_total_price), 2) DESC NULLS LAST, supplier_id NULLS LAST
LIMIT 5
