SELECT *
FROM typed_reviews
