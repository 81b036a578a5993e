SELECT seq, outcome AS reason, payload
FROM (
    -- include: streaming/classified_messages
)
WHERE outcome NOT IN ('ok', 'no_date')
