SELECT dimension, min(row_key) AS first_row_key, count(*) AS row_count
FROM (
    -- include: plans/natural_keys
)
WHERE staged AND complete
GROUP BY dimension, key
