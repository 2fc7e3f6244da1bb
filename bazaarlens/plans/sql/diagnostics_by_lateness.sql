SELECT late::DOUBLE AS is_late_delivery,
       count(*) AS total_orders,
       round(round(100 * avg(review_score), 8)) / 100 AS avg_review_score,
       round(avg(paid)) / 100 AS avg_payment_value,
       round(avg(100 * days)) / 100 AS avg_delivery_days
FROM test_orders
GROUP BY ALL
ORDER BY is_late_delivery NULLS FIRST
