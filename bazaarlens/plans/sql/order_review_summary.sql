SELECT *
FROM review_summary
