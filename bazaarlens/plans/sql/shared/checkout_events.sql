-- The order event of each checked-out cart.
SELECT 'order_rt_' || cart_id AS order_id,
       customer_id,
       strftime(checked_out_at, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
       product_id, product_category_name,
       cents / 100 AS price,
       freight_value, payment_type,
       (cents + round(freight_value * 100)) / 100 AS payment_value,
       customer_city
FROM checkouts
