SELECT seller_id, seller_state,
       sum(cents) / 100 AS revenue,
       count(order_id) AS order_count,
       count(late) FILTER (order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (order_status = 'delivered' AND late = 1) AS late_orders,
       avg(review_score) AS avg_review
FROM sellers
LEFT JOIN (SELECT seller_id, order_id, sum(cents) AS cents FROM item_cents GROUP BY ALL)
    USING (seller_id)
LEFT JOIN timed_orders USING (order_id)
LEFT JOIN review_summary USING (order_id)
GROUP BY seller_id, seller_state
