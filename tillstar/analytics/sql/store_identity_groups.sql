WITH RECURSIVE contacts AS (
    SELECT store_id, kind, lower(regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS contact
    FROM dim_store UNPIVOT (text FOR kind IN (store_email, store_phone))
), links AS (
    SELECT a.store_id AS here, b.store_id AS there
    FROM contacts a JOIN contacts b USING (kind, contact)
    WHERE contact <> ''
), reach AS (
    SELECT store_id, store_id AS reached FROM dim_store
    UNION
    SELECT store_id, there FROM reach JOIN links ON here = reached
), revenue AS (
    SELECT store_id AS reached, sum(sale_total_price) AS amount FROM fact_sales GROUP BY ALL
)
SELECT store_id, min(reached) AS group_id, count(*) AS group_size, coalesce(sum(amount), 0) AS group_revenue
FROM reach LEFT JOIN revenue USING (reached)
GROUP BY store_id
