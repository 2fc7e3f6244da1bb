SELECT review_score, count(*) AS order_count
FROM review_summary
GROUP BY review_score
ORDER BY review_score NULLS FIRST
