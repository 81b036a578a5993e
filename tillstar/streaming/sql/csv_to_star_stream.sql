WITH records AS (
    SELECT [nullif(regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') FOR text IN fields] AS texts,
           [try_strptime(regexp_extract(text, '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})$'),
                         ['%Y-%m-%d', '%m/%d/%Y', '%d.%m.%Y']) FOR text IN [fields[18], fields[45]]] AS dates,
           [try_cast(regexp_extract(text, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
                     AS DOUBLE) FOR text IN [fields[49], fields[50]]] AS measures
    FROM (
        -- include: plans/csv_records
    )
    WHERE file_name GLOB '*.csv'
)
SELECT year(dates[2])::INT AS year, month(dates[2])::INT AS month, count(*) AS sale_count,
       sum(coalesce(try_cast(trunc(measures[1]) AS INT), 0))::BIGINT AS total_quantity,
       sum(coalesce(measures[2], 0)) AS total_revenue, count(DISTINCT texts[5]) AS customers,
       count(DISTINCT texts[36:37]) FILTER (WHERE list_count(texts[36:37]) = 2) AS stores
FROM records
WHERE dates[2] IS NOT NULL AND (texts[16] IS NULL OR texts[17] IS NULL OR dates[1] IS NOT NULL)
GROUP BY year, month
