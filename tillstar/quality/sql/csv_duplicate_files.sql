WITH files AS (
    SELECT file_name, list_sort(list(list_resize(fields, 50))) AS content, count(*) AS records
    FROM (
        -- include: plans/csv_records
    )
    WHERE file_name GLOB '*.csv'
    GROUP BY file_name
)
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original_file, records
FROM files
QUALIFY file_name <> original_file
