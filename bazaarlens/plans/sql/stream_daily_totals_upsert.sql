SELECT purchased_at::DATE AS purchase_date, customer_city, payment_type,
       count(order_id) AS total_orders,
       sum(cents) / 100 AS total_revenue
FROM decoded_messages
GROUP BY ALL
