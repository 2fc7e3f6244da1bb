-- Revenue and growth per product and purchase month.
SELECT product_id, month,
       sum(cents) / 100 AS revenue,
       (sum(cents) - lag(sum(cents)) OVER series) / 100 AS growth
FROM item_cents
JOIN timed_orders USING (order_id)
GROUP BY product_id, month
WINDOW series AS (PARTITION BY product_id ORDER BY month NULLS FIRST)
