SELECT sent_day, store_id, store_name, count(*) AS sale_count, sum(sale_total_price) AS total_revenue
FROM (
    -- include: streaming/classified_messages
)
LEFT JOIN dim_store USING (store_email, store_phone)
WHERE outcome = 'ok'
GROUP BY ALL
