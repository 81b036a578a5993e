WITH records AS (
    SELECT file_name, try_strptime(regexp_extract(fields[45], '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y') AS sale_date,
           [try_cast(regexp_extract(text, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
                     AS DOUBLE) FOR text IN [fields[49], fields[50]]] AS measures
    FROM (
        -- include: plans/csv_records
    )
    WHERE file_name GLOB 'MOCK_DATA*.csv'
)
SELECT file_name, count(*) AS rows_loaded, count(*) FILTER (WHERE sale_date IS NULL) AS undated_rows,
       sum(try_cast(trunc(measures[1]) AS INT))::BIGINT AS total_quantity, sum(measures[2]) AS total_revenue
FROM records
GROUP BY ALL
