SELECT strftime(first_purchase, '%Y-%m') AS cohort_month,
       date_diff('month', first_purchase, order_purchase_timestamp)::INTEGER AS months_since,
       max(count(DISTINCT customer_unique_id)) OVER (PARTITION BY cohort_month) AS cohort_size,
       count(DISTINCT customer_unique_id) AS active_customers,
       count(DISTINCT order_id) AS order_count,
       sum(cents) / 100 AS revenue,
       round(10000 * active_customers / cohort_size) / 100 AS retention_rate
FROM (
    SELECT *, min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_purchase
    FROM typed_orders
    JOIN shop_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
LEFT JOIN payment_cents USING (order_id)
GROUP BY cohort_month, months_since
ORDER BY cohort_month, months_since
