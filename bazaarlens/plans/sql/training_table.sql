SELECT *
FROM review_summary
JOIN model_features USING (order_id)
