-- Every record of every file, as a list of fields in which empty ones are null.
WITH files AS (
    SELECT file_name, regexp_extract_all(csv_text, '(?:[^"\r\n]|"[^"]*")+')[2:] AS lines FROM csv_files
), records AS (
    SELECT file_name, generate_subscripts(lines, 1) AS record_no, unnest(lines) AS line FROM files
)
SELECT file_name, record_no,
       [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*")*)', 1)] AS fields
FROM records
