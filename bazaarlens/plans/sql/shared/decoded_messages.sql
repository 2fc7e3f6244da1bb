-- The messages with their ten fields, purchase time and payment in cents.
WITH documents AS (
    SELECT message_id, received_at, TRY_CAST(try(decode(payload)) AS JSON) AS body
    FROM order_messages
), fields AS (
    SELECT message_id, received_at,
           coalesce(json_type(body) = 'OBJECT', false) AS readable,
           body ->> '$.order_id' AS order_id,
           body ->> '$.customer_id' AS customer_id,
           body ->> '$.order_purchase_timestamp' AS order_purchase_timestamp,
           body ->> '$.product_id' AS product_id,
           body ->> '$.product_category_name' AS product_category_name,
           TRY_CAST((body -> '$.price')::VARCHAR AS DOUBLE) AS price,
           TRY_CAST((body -> '$.freight_value')::VARCHAR AS DOUBLE) AS freight_value,
           body ->> '$.payment_type' AS payment_type,
           TRY_CAST((body -> '$.payment_value')::VARCHAR AS DOUBLE) AS payment_value,
           body ->> '$.customer_city' AS customer_city
    FROM documents
)
SELECT *,
       try_strptime(regexp_extract(order_purchase_timestamp, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                    '%Y-%m-%d %H:%M:%S') AS purchased_at,
       round(payment_value * 100)::BIGINT AS cents
FROM fields
