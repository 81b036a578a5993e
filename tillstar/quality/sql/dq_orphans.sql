WITH dangling AS (
    SELECT 'customer' AS dimension, customer_id AS missing_id, sale_id
    FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'seller', seller_id, sale_id FROM fact_sales ANTI JOIN dim_seller USING (seller_id)
    UNION ALL SELECT 'product', product_id, sale_id FROM fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'store', store_id, sale_id FROM fact_sales ANTI JOIN dim_store USING (store_id)
    UNION ALL SELECT 'supplier', supplier_id, sale_id FROM fact_sales ANTI JOIN dim_supplier USING (supplier_id)
)
SELECT dimension, missing_id, count(*) AS fact_rows, min(sale_id) AS first_sale_id
FROM dangling
WHERE missing_id IS NOT NULL
GROUP BY ALL
