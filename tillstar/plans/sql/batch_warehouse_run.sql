WITH records AS (
    SELECT fields,
           [try_cast(regexp_extract(text, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
                     AS DOUBLE) FOR text IN [fields[49], fields[50]]] AS measures,
           try_strptime(regexp_extract(fields[18], '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')::DATE AS release_date
    FROM (
        -- include: plans/csv_records
    )
    WHERE file_name GLOB 'MOCK_DATA*.csv'
), sales AS (
    SELECT fields[5] AS customer, fields[13] AS seller, fields[40] AS supplier, [fields[36], fields[37]] AS store,
           [fields[16], fields[17], release_date::VARCHAR, coalesce(fields[19], 'Unknown'),
            coalesce(fields[20], 'Unknown'), coalesce(fields[21], 'Standard')] AS product,
           try_cast(trunc(measures[1]) AS INT) AS quantity, measures[2] AS total
    FROM records
)
SELECT CASE WHEN list_count(product) = 6 THEN product[2] END AS product_category, count(*) AS sale_count,
       sum(quantity)::BIGINT AS total_quantity, sum(total) AS total_revenue,
       count(DISTINCT customer) AS customers, count(DISTINCT seller) AS sellers,
       count(DISTINCT product) FILTER (WHERE list_count(product) = 6) AS products,
       count(DISTINCT store) FILTER (WHERE list_count(store) = 2) AS stores, count(DISTINCT supplier) AS suppliers
FROM sales
GROUP BY product_category
