-- Revenue and percentage of the total per English category name.
SELECT product_category_name_english,
       part / 100 AS revenue,
       round(10000 * part / nullif(sum(part) OVER (), 0)) / 100 AS revenue_percentage
FROM (
    SELECT product_category_name_english, sum(cents) AS part
    FROM item_cents
    JOIN products USING (product_id)
    JOIN category_translation USING (product_category_name)
    GROUP BY ALL
)
