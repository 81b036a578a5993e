WITH declared AS (
    SELECT replace(column_name, 'source_id', 'id') AS member
    FROM (DESCRIBE staged_sales)
    WHERE column_name <> 'row_key'
), objects AS (
    SELECT seq, json_keys(try_cast(payload AS JSON)) AS names
    FROM sale_messages
    WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'
), deviations AS (
    SELECT seq, member, 'missing' AS deviation FROM objects JOIN declared ON NOT list_contains(names, member)
    UNION
    SELECT seq, member, 'unknown'
    FROM (SELECT seq, unnest(names) AS member FROM objects) ANTI JOIN declared USING (member)
)
SELECT member, deviation, count(*) AS message_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM deviations
GROUP BY ALL
