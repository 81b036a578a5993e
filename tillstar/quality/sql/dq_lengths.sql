SELECT column_name, count(*) FILTER (WHERE length(text) > 50) AS too_long, max(length(text))::INT AS max_length,
       min(row_key) FILTER (WHERE length(text) > 50) AS first_row_key
FROM (
    -- include: quality/limited_texts
)
GROUP BY ALL
