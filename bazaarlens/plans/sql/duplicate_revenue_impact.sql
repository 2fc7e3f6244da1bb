SELECT month,
       sum(cents) / 100 AS revenue,
       sum(cents) FILTER (copy = 1) / 100 AS deduplicated_revenue,
       count(*) FILTER (copy > 1) AS repeated_rows,
       round(10000 * sum(cents * (copy > 1)::INT) / nullif(sum(cents), 0)) / 100
           AS repeated_percentage
FROM (SELECT *, row_number() OVER (PARTITION BY payment) AS copy FROM payment_cents AS payment)
JOIN timed_orders USING (order_id)
GROUP BY month
ORDER BY month NULLS FIRST
