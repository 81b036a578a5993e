WITH required AS (
    SELECT 'dim_' || split_part(column_name, '_', 1) AS owner, column_name
    FROM unnest(['customer_email', 'seller_email', 'supplier_email', 'product_name', 'product_category',
                 'product_release_date', 'product_brand', 'product_color', 'product_size']) AS names(column_name)
), checked AS (
    SELECT unnest(['staged_sales', owner]) AS table_name, column_name FROM required
), all_rows AS (
    SELECT 'staged_sales' AS table_name, to_json(staged_sales) AS content FROM staged_sales
    UNION ALL SELECT 'dim_customer', to_json(dim_customer) FROM dim_customer
    UNION ALL SELECT 'dim_seller', to_json(dim_seller) FROM dim_seller
    UNION ALL SELECT 'dim_product', to_json(dim_product) FROM dim_product
    UNION ALL SELECT 'dim_supplier', to_json(dim_supplier) FROM dim_supplier
)
SELECT table_name, column_name, count(content) AS row_count,
       count(content) FILTER (WHERE (content ->> column_name) IS NULL) AS null_count,
       count(content) FILTER (WHERE regexp_full_match(content ->> column_name, '[\t-\r\x85\pZ]*')) AS blank_count
FROM checked LEFT JOIN all_rows USING (table_name)
GROUP BY ALL
