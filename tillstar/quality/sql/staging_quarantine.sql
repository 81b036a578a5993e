SELECT row_key, column_name, CASE WHEN text IS NULL THEN 'required' ELSE 'length' END AS broken_rule
FROM (
    -- include: quality/limited_texts
)
WHERE length(text) > 50
   OR text IS NULL
      AND column_name IN ('customer_email', 'seller_email', 'supplier_email', 'product_name', 'product_category')
UNION ALL
SELECT row_key, 'product_release_date', 'required' FROM staged_sales WHERE product_release_date IS NULL
