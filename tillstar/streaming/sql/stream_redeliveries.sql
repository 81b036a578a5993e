SELECT seq, first_value(seq) OVER same_payload AS original_seq,
       (epoch_us(sent_at) - first_value(epoch_us(sent_at)) OVER same_payload) // 1000 AS delay_ms
FROM sale_messages
WHERE payload IS NOT NULL
WINDOW same_payload AS (PARTITION BY payload ORDER BY seq)
QUALIFY seq > original_seq
