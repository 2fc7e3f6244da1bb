SELECT seller_id, order_count, total / 100 AS revenue, review_count, avg_review
FROM (
    SELECT seller_id,
           count(DISTINCT order_id) AS order_count,
           sum(cents) AS total,
           count(DISTINCT review_id) AS review_count,
           round(100 * sum(review_score) / count(review_score)) / 100 AS avg_review
    FROM (SELECT seller_id, order_id, sum(cents) AS cents FROM item_cents GROUP BY ALL)
    JOIN typed_reviews USING (order_id)
    GROUP BY seller_id
)
QUALIFY total * count(total) OVER () > sum(total) OVER () AND avg_review < 4 AND review_count >= 10
ORDER BY total DESC, seller_id NULLS FIRST
