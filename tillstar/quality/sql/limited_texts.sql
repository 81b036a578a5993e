-- One row per staged row and text column with a length limit.
SELECT * FROM (
    SELECT * EXCLUDE (source_id, customer_age, product_release_date, product_price, product_quantity, product_weight,
                      product_description, product_rating, product_reviews, product_expiry_date, sale_date,
                      sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, sale_total_price)
    FROM staged_sales
) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
