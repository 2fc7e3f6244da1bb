WITH order_records AS (
    SELECT record['order_id'] AS order_id,
           regexp_extract(record['order_purchase_timestamp'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$')
               AS clock,
           strftime(try_strptime(clock, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
    FROM csv_records
    WHERE table_name = 'shop_orders'
), payment_records AS (
    SELECT record['order_id'] AS order_id,
           regexp_extract(record['payment_value'], '^ *([+-]?[\d.]+([eE][+-]?\d+)?) *$', 1)
               AS number,
           round(TRY_CAST(number AS DOUBLE) * 100)::BIGINT AS cents
    FROM csv_records
    WHERE table_name = 'order_payments'
)
SELECT month,
       sum(cents) / 100 AS revenue,
       (sum(cents) - lag(sum(cents)) OVER (ORDER BY month NULLS FIRST)) / 100 AS revenue_growth
FROM order_records
JOIN payment_records USING (order_id)
GROUP BY month
ORDER BY month NULLS FIRST
