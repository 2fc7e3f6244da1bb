WITH classes AS (
    SELECT cutoff,
           count(*) FILTER (label = class) AS actual,
           count(*) FILTER ((score >= cutoff)::INT = class) AS predicted,
           count(*) FILTER (label = class AND (score >= cutoff)::INT = class) AS hits,
           coalesce(hits / nullif(predicted, 0), 0) AS class_precision,
           coalesce(hits / nullif(actual, 0), 0) AS class_recall
    FROM (SELECT *, unnest([0, 1]) AS class
          FROM (SELECT label, score, unnest([-2, 0, 2]) AS cutoff FROM test_orders))
    GROUP BY cutoff, class
), metrics AS (
    SELECT cutoff,
           sum(hits) / sum(actual) AS accuracy,
           sum(actual * coalesce(2 * class_precision * class_recall
                                 / nullif(class_precision + class_recall, 0), 0))
               / sum(actual) AS f1_score,
           sum(actual * class_precision) / sum(actual) AS weighted_precision,
           sum(actual * class_recall) / sum(actual) AS weighted_recall
    FROM classes
    GROUP BY cutoff
)
SELECT *, row_number() OVER (ORDER BY f1_score DESC, cutoff) = 1 AS is_best
FROM metrics
