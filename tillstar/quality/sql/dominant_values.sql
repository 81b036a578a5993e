SELECT column_name, text AS key_value, count(*) AS estimated_rows
FROM (
    -- include: quality/limited_texts
)
WHERE text IS NOT NULL
  AND column_name IN ('customer_email', 'seller_email', 'product_name', 'store_email', 'supplier_email')
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM staged_sales)
