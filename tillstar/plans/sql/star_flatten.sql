SELECT sale_id, sale_date, sale_quantity, sale_total_price,
       CASE WHEN sale_quantity > 0 THEN sale_total_price / sale_quantity END AS unit_price,
       customer_email, customer_country, seller_email, product_name, product_category, product_brand,
       store_name, store_city, store_country, supplier_name, supplier_country
FROM fact_sales
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_supplier USING (supplier_id)
