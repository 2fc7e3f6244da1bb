SELECT time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS window_end,
       coalesce(list(order_id ORDER BY order_id) FILTER (order_id IS NOT NULL), []) AS order_ids,
       product_category_name, customer_city, payment_type,
       count(order_id) AS total_orders,
       sum(cents) / 100 AS total_revenue
FROM decoded_messages
GROUP BY ALL
