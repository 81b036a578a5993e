SELECT sale_id,
       min(sale_id) OVER (PARTITION BY customer_id, seller_id, product_id, store_id, supplier_id,
                                       sale_date, sale_quantity, sale_total_price, source_id) AS kept_sale_id,
       sale_date, sale_total_price
FROM fact_sales
WHERE source_id IS NOT NULL
QUALIFY sale_id > kept_sale_id
