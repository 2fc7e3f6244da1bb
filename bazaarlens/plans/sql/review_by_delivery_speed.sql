SELECT CASE WHEN days > 10 THEN 'Slow' WHEN days > 5 THEN 'Normal' ELSE 'Fast' END
           AS delivery_group,
       round(100 * sum(review_score) / count(review_score)) / 100 AS avg_review,
       count(*) AS total_orders
FROM timed_orders
JOIN typed_reviews USING (order_id)
WHERE order_status = 'delivered' AND days IS NOT NULL
GROUP BY delivery_group
ORDER BY min(days)
