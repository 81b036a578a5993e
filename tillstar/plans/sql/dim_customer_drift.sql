WITH latest AS (
    SELECT * FROM staged_sales QUALIFY row_number() OVER (PARTITION BY customer_email ORDER BY row_key DESC) = 1
), pairs AS (
    SELECT customer_id, row_key, to_json(dim_customer) AS stored, to_json(latest) AS staged,
           unnest(['customer_first_name', 'customer_last_name', 'customer_age', 'customer_country',
                   'customer_postal_code', 'customer_pet_type', 'customer_pet_name', 'customer_pet_breed'])
               AS column_name
    FROM dim_customer JOIN latest ON latest.customer_email = dim_customer.customer_email
)
SELECT customer_id, column_name, stored ->> column_name AS stored_value, staged ->> column_name AS staged_value, row_key
FROM pairs
WHERE stored_value IS DISTINCT FROM staged_value
