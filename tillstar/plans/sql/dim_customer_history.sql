WITH moves AS (
    SELECT *, (customer_country, customer_postal_code) IS DISTINCT FROM lag((customer_country, customer_postal_code))
                  OVER (PARTITION BY customer_email ORDER BY sale_date, row_key) AS moved
    FROM staged_sales
    WHERE customer_email IS NOT NULL AND sale_date IS NOT NULL
), numbered AS (
    SELECT *, count_if(moved) OVER (PARTITION BY customer_email ORDER BY sale_date, row_key)::INT AS version_no
    FROM moves
)
SELECT customer_email, version_no, customer_country, customer_postal_code, min(sale_date) AS valid_from,
       lead(min(sale_date)) OVER (PARTITION BY customer_email ORDER BY version_no) AS valid_to, count(*) AS row_count
FROM numbered
GROUP BY customer_email, version_no, customer_country, customer_postal_code
