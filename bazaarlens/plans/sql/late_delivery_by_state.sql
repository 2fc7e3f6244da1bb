SELECT customer_state,
       count(*) AS total_delivered_orders,
       sum(late)::BIGINT AS late_orders,
       round(10000 * sum(late) / count(*)) / 100 AS late_rate
FROM timed_orders
JOIN shop_customers USING (customer_id)
WHERE order_status = 'delivered' AND late IS NOT NULL
GROUP BY customer_state
ORDER BY late_rate DESC, customer_state NULLS FIRST
