-- Every message with its outcome and the few fields that the reports need.
WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS body
    FROM sale_messages
), typed AS (
    SELECT *,
           [nullif(regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
            FOR text IN (body ->> ['product_name', 'product_category', 'store_email', 'store_phone'])] AS texts,
           [try_strptime(regexp_extract(text, '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})$'),
                         ['%Y-%m-%d', '%m/%d/%Y', '%d.%m.%Y'])::DATE
            FOR text IN (body ->> ['product_release_date', 'sale_date'])] AS dates,
           [try_cast(regexp_extract(text, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
                     AS DOUBLE)
            FOR text IN (body ->> ['sale_quantity', 'sale_total_price'])] AS numbers
    FROM parsed
)
SELECT seq, payload, make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
       texts[3] AS store_email, texts[4] AS store_phone, dates[2] AS sale_date,
       coalesce(try_cast(trunc(numbers[1]) AS INT), 0) AS sale_quantity, coalesce(numbers[2], 0) AS sale_total_price,
       CASE WHEN body IS NULL THEN 'malformed_json'
            WHEN texts[1] IS NOT NULL AND texts[2] IS NOT NULL AND dates[1] IS NULL THEN 'product_release_date'
            WHEN dates[2] IS NULL THEN 'no_date'
            ELSE 'ok' END AS outcome
FROM typed
