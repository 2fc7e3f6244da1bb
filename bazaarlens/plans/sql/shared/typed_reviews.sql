-- The reviews with their scores and times parsed.
SELECT review_id, order_id,
       TRY_CAST(regexp_extract(review_score, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)
           AS review_score,
       review_comment_title, review_comment_message,
       try_strptime(
           regexp_extract(COLUMNS('_(timestamp|date)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
           '%Y-%m-%d %H:%M:%S')
FROM order_reviews
