SELECT supplier_id, supplier_name,
       avg(sale_total_price / sale_quantity) FILTER (WHERE sale_quantity > 0) AS avg_unit_price
FROM fact_sales LEFT JOIN dim_supplier USING (supplier_id)
GROUP BY ALL
