WITH blocks AS (
    SELECT block, sum(size) OVER (ORDER BY block) - size AS start, sum(size) OVER () AS width
    FROM (SELECT block, count(nullif(train_count, 0)) + 1 AS size FROM category_codes GROUP BY ALL)
)
SELECT order_id,
       max(width)::INT AS width,
       list((start + category_index)::INT ORDER BY block) AS hot_slots
FROM order_categories
JOIN category_codes USING (block, category)
JOIN blocks USING (block)
GROUP BY order_id
