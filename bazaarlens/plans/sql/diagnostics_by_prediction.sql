SELECT label, prediction,
       count(*) AS total_orders,
       round(round(100 * avg(review_score), 8)) / 100 AS avg_review_score,
       round(avg(paid)) / 100 AS avg_payment_value,
       round(avg(priced)) / 100 AS avg_price_total,
       round(avg(freight)) / 100 AS avg_freight_value,
       round(avg(100 * days)) / 100 AS avg_delivery_days,
       round(avg(100 * delay)) / 100 AS avg_delivery_delay_days,
       round(avg(10000 * late)) / 10000 AS late_delivery_ratio
FROM test_orders
GROUP BY ALL
ORDER BY label, prediction
