SELECT CASE WHEN days IS NULL THEN 'Unknown'
            WHEN days > 10 THEN 'Slow'
            WHEN days > 5 THEN 'Normal'
            ELSE 'Fast' END AS delivery_group,
       count(*) AS total_orders,
       round(round(100 * avg(review_score), 8)) / 100 AS avg_review_score,
       round(avg(paid)) / 100 AS avg_payment_value,
       round(avg(freight)) / 100 AS avg_freight_value
FROM test_orders
GROUP BY ALL
ORDER BY avg_review_score DESC NULLS LAST, delivery_group
