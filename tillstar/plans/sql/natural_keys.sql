-- Every staged row once per dimension, and every stored member, with key and attributes as lists of text.
WITH all_rows AS (
    SELECT 'staged_sales' AS table_name, * FROM (
        -- include: plans/staged_with_defaults
    )
    UNION ALL BY NAME SELECT 'dim_customer' AS table_name, * FROM dim_customer
    UNION ALL BY NAME SELECT 'dim_seller' AS table_name, * FROM dim_seller
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, * FROM dim_product
    UNION ALL BY NAME SELECT 'dim_store' AS table_name, * FROM dim_store
    UNION ALL BY NAME SELECT 'dim_supplier' AS table_name, * FROM dim_supplier
), per_dimension AS (
    SELECT table_name, row_key, 'customer' AS dimension, [customer_email] AS key,
           [customer_first_name, customer_last_name, customer_age::VARCHAR, customer_country, customer_postal_code,
            customer_pet_type, customer_pet_name, customer_pet_breed] AS attributes
    FROM all_rows
    UNION ALL
    SELECT table_name, row_key, 'seller', [seller_email],
           [seller_first_name, seller_last_name, seller_country, seller_postal_code]
    FROM all_rows
    UNION ALL
    SELECT table_name, row_key, 'product',
           [product_name, product_category, product_release_date::VARCHAR, product_brand, product_color, product_size],
           [product_price::VARCHAR, product_quantity::VARCHAR, pet_category, product_weight::VARCHAR, product_material,
            product_description, product_rating::VARCHAR, product_reviews::VARCHAR, product_expiry_date::VARCHAR]
    FROM all_rows
    UNION ALL
    SELECT table_name, row_key, 'store', [store_email, store_phone],
           [store_name, store_location, store_city, store_state, store_country]
    FROM all_rows
    UNION ALL
    SELECT table_name, row_key, 'supplier', [supplier_email],
           [supplier_name, supplier_contact, supplier_phone, supplier_address, supplier_city, supplier_country]
    FROM all_rows
)
SELECT *, table_name = 'staged_sales' AS staged, list_count(key) = len(key) AS complete
FROM per_dimension
WHERE table_name IN ('staged_sales', 'dim_' || dimension)
