-- Columns, rows and distinct rows of the nine tables.
SELECT *
FROM (
    SELECT 'shop_orders', 8, count(*), count(DISTINCT t) FROM shop_orders AS t
    UNION ALL
    SELECT 'shop_customers', 5, count(*), count(DISTINCT t) FROM shop_customers AS t
    UNION ALL
    SELECT 'order_items', 7, count(*), count(DISTINCT t) FROM order_items AS t
    UNION ALL
    SELECT 'order_payments', 5, count(*), count(DISTINCT t) FROM order_payments AS t
    UNION ALL
    SELECT 'order_reviews', 7, count(*), count(DISTINCT t) FROM order_reviews AS t
    UNION ALL
    SELECT 'products', 9, count(*), count(DISTINCT t) FROM products AS t
    UNION ALL
    SELECT 'sellers', 4, count(*), count(DISTINCT t) FROM sellers AS t
    UNION ALL
    SELECT 'category_translation', 2, count(*), count(DISTINCT t) FROM category_translation AS t
    UNION ALL
    SELECT 'geolocation', 5, count(*), count(DISTINCT t) FROM geolocation AS t
) AS sizes (table_name, column_count, rows_before, rows_after)
