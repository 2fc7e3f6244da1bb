-- The delivery and calendar features of every order.
SELECT order_id,
       days::DOUBLE AS delivery_days,
       (order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE)::DOUBLE
           AS estimated_delivery_days,
       delay::DOUBLE AS delivery_delay_days,
       date_diff('second', order_purchase_timestamp, order_approved_at) / 3600 AS approval_hours,
       late::DOUBLE AS is_late_delivery,
       (order_delivered_customer_date IS NOT NULL)::DOUBLE AS has_delivery_info,
       year(order_purchase_timestamp)::DOUBLE AS purchase_year,
       month(order_purchase_timestamp)::DOUBLE AS purchase_month,
       (dayofweek(order_purchase_timestamp) + 1)::DOUBLE AS purchase_dayofweek
FROM timed_orders
