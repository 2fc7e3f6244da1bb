WITH cells AS (
    SELECT 'shop_orders' AS table_name, column_name, text
    FROM shop_orders
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_(timestamp|at|date)$')))
    UNION ALL
    SELECT 'order_items', 'shipping_limit_date', shipping_limit_date
    FROM order_items
    UNION ALL
    SELECT 'order_reviews', column_name, text
    FROM order_reviews
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_(timestamp|date|score)$')))
)
SELECT table_name, column_name,
       count(*) - count(text) AS null_count,
       count(*) FILTER (
           CASE WHEN column_name = 'review_score'
                THEN regexp_full_match(text, ' *[+-]?\d+(\.\d+)? *')
                ELSE try_strptime(regexp_extract(text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                                  '%Y-%m-%d %H:%M:%S') IS NOT NULL END) AS parsed_count,
       count(text) - parsed_count AS failed_count
FROM cells
GROUP BY table_name, column_name
