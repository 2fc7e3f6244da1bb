-- The orders with everything that follows from their times.
SELECT *,
       strftime(order_purchase_timestamp, '%Y-%m') AS month,
       order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days,
       order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay,
       (order_delivered_customer_date > order_estimated_delivery_date)::INT AS late
FROM typed_orders
