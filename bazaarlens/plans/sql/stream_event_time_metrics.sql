SELECT time_bucket(INTERVAL 10 SECOND, purchased_at) + INTERVAL 10 SECOND AS window_end,
       product_category_name, customer_city, payment_type,
       count(order_id) AS total_orders,
       sum(cents) / 100 AS total_revenue
FROM decoded_messages
WHERE purchased_at BETWEEN received_at - INTERVAL 10 MINUTE AND received_at + INTERVAL 10 MINUTE
GROUP BY ALL
