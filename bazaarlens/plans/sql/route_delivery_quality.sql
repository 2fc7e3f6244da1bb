SELECT regexp_replace(coalesce(seller_state, ''), '^ *$', 'Unknown') AS seller_state,
       regexp_replace(coalesce(customer_state, ''), '^ *$', 'Unknown') AS customer_state,
       count(*) AS total_orders,
       sum(late)::BIGINT AS late_orders,
       round(10000 * sum(late) / count(*)) / 100 AS late_rate,
       avg(days) AS avg_delivery_days
FROM timed_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN item_summary USING (order_id)
WHERE order_status = 'delivered' AND late IS NOT NULL AND days IS NOT NULL
GROUP BY 1, 2
