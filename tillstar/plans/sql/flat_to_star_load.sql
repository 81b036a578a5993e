SELECT row_key, source_id, sale_date, sale_quantity, sale_total_price, customer_email,
       CASE WHEN customer_email IS NOT NULL THEN first_value(customer_country) OVER same_customer END
           AS customer_country,
       seller_email,
       CASE WHEN has_product THEN product_name END AS product_name,
       CASE WHEN has_product THEN first_value(product_price) OVER same_product END AS product_price,
       CASE WHEN store_phone IS NOT NULL THEN store_email END AS store_email,
       CASE WHEN store_email IS NOT NULL THEN store_phone END AS store_phone,
       supplier_email
FROM (
    SELECT *, [product_name, product_category, product_release_date::VARCHAR,
               product_brand, product_color, product_size] AS product_key,
           list_count(product_key) = 6 AS has_product
    FROM staged_sales
)
WINDOW same_customer AS (PARTITION BY customer_email ORDER BY row_key),
       same_product AS (PARTITION BY product_key ORDER BY row_key)
