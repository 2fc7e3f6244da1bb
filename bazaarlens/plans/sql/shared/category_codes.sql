-- The code of each category, by its frequency in train.
SELECT *,
       least(row_number() OVER (PARTITION BY feature ORDER BY train_count DESC, category) - 1,
             count(nullif(train_count, 0)) OVER (PARTITION BY feature))::INT AS category_index
FROM (
    SELECT block, feature, category, count(*) FILTER (split = 'train') AS train_count
    FROM order_categories
    GROUP BY ALL
)
