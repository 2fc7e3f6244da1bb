SELECT file_id, review_id, order_id,
       TRY_CAST(regexp_extract(review_score, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)
           AS review_score,
       review_comment_title, review_comment_message,
       try_strptime(
           regexp_extract(COLUMNS('_(timestamp|date)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
           '%Y-%m-%d %H:%M:%S')
FROM (
    SELECT file_id,
           record['review_id'] AS review_id,
           record['order_id'] AS order_id,
           record['review_score'] AS review_score,
           record['review_comment_title'] AS review_comment_title,
           record['review_comment_message'] AS review_comment_message,
           record['review_creation_date'] AS review_creation_date,
           record['review_answer_timestamp'] AS review_answer_timestamp
    FROM csv_records
    WHERE table_name = 'order_reviews'
)
