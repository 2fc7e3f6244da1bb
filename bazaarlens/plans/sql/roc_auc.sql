SELECT count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT label,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM test_orders
)
