SELECT * REPLACE (coalesce(product_brand, 'Unknown') AS product_brand,
                  coalesce(product_color, 'Unknown') AS product_color,
                  coalesce(product_size, 'Standard') AS product_size)
FROM staged_sales
