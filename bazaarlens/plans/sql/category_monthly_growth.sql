SELECT product_category_name_english, month,
       total / 100 AS revenue,
       (total - lag(total) OVER series) / 100 AS growth,
       round(10000 * total / nullif(sum(total) OVER (PARTITION BY month), 0)) / 100
           AS revenue_percentage
FROM (
    SELECT product_category_name_english, month, sum(cents) AS total
    FROM item_cents
    JOIN timed_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN category_translation USING (product_category_name)
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY product_category_name_english ORDER BY month NULLS FIRST)
