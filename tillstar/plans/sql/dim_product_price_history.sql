WITH priced AS (
    SELECT struct_pack(product_name, product_category, product_release_date,
                       product_brand, product_color, product_size) AS product,
           product_price, sale_date, row_key
    FROM (
        -- include: plans/staged_with_defaults
    )
    WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND product_release_date IS NOT NULL
      AND product_price IS NOT NULL AND sale_date IS NOT NULL
), changes AS (
    SELECT *, product_price IS DISTINCT FROM
                  lag(product_price) OVER (PARTITION BY product ORDER BY sale_date, row_key) AS changed
    FROM priced
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY product ORDER BY sale_date, row_key)::INT AS version_no FROM changes
), versions AS (
    SELECT product, version_no, product_price, min(sale_date) AS valid_from, count(*) AS row_count
    FROM numbered
    GROUP BY ALL
)
SELECT product.*, version_no, product_price, valid_from,
       lead(valid_from) OVER (PARTITION BY product ORDER BY version_no) AS valid_to, row_count
FROM versions
