-- The mean score and label of each order id in the reviews.
SELECT order_id,
       avg(review_score) AS review_score,
       coalesce(avg(review_score) >= 4, false)::DOUBLE AS label
FROM typed_reviews
GROUP BY order_id
