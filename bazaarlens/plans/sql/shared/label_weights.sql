-- Orders per label and side, and the weight that balances the labels in train.
SELECT *,
       sum(train_count) OVER ()
           / (count(nullif(train_count, 0)) OVER () * nullif(train_count, 0)) AS class_weight
FROM (
    SELECT label,
           count(*) FILTER (split = 'train') AS train_count,
           count(*) FILTER (split = 'test') AS test_count
    FROM labelled_orders
    GROUP BY label
)
