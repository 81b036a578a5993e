SELECT sent_day, outcome, count(*) AS message_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    -- include: streaming/classified_messages
)
GROUP BY ALL
