SELECT month,
       sum(cents) / 100 AS revenue,
       (sum(cents) - lag(sum(cents)) OVER (ORDER BY month NULLS FIRST)) / 100 AS revenue_growth
FROM timed_orders
JOIN payment_cents USING (order_id)
GROUP BY month
ORDER BY month NULLS FIRST
