SELECT row_key, customer_id, seller_id, product_id, store_id, supplier_id,
       sale_date, sale_quantity, sale_total_price, source_id
FROM (
    -- include: plans/staged_with_defaults
)
LEFT JOIN dim_customer USING (customer_email)
LEFT JOIN dim_seller USING (seller_email)
LEFT JOIN dim_product
    USING (product_name, product_category, product_release_date, product_brand, product_color, product_size)
LEFT JOIN dim_store USING (store_email, store_phone)
LEFT JOIN dim_supplier USING (supplier_email)
