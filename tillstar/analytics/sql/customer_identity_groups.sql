WITH RECURSIVE uses AS (
    SELECT lower(regexp_replace(customer_email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS email,
           sale_customer_id, count(*) AS row_count
    FROM staged_sales
    WHERE email <> ''
    GROUP BY ALL
), links AS (
    SELECT DISTINCT a.email AS here, b.email AS there FROM uses a JOIN uses b USING (sale_customer_id)
), reach AS (
    SELECT email, sum(row_count)::BIGINT AS row_count, email AS reached FROM uses GROUP BY email
    UNION
    SELECT email, row_count, there FROM reach JOIN links ON here = reached
)
SELECT email, row_count, min(reached) AS group_email, count(*) AS group_size
FROM reach
GROUP BY ALL
