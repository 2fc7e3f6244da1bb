WITH links (child_table, key_column, parent_table, key, known) AS (
    SELECT 'shop_orders', 'customer_id', 'shop_customers', customer_id,
           customer_id IN (SELECT customer_id FROM shop_customers)
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'order_id', 'shop_orders', order_id,
           order_id IN (SELECT order_id FROM shop_orders)
    FROM order_items
    UNION ALL
    SELECT 'order_payments', 'order_id', 'shop_orders', order_id,
           order_id IN (SELECT order_id FROM shop_orders)
    FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'order_id', 'shop_orders', order_id,
           order_id IN (SELECT order_id FROM shop_orders)
    FROM order_reviews
    UNION ALL
    SELECT 'order_items', 'product_id', 'products', product_id,
           product_id IN (SELECT product_id FROM products)
    FROM order_items
    UNION ALL
    SELECT 'order_items', 'seller_id', 'sellers', seller_id,
           seller_id IN (SELECT seller_id FROM sellers)
    FROM order_items
    UNION ALL
    SELECT 'products', 'product_category_name', 'category_translation', product_category_name,
           product_category_name IN (SELECT product_category_name FROM category_translation)
    FROM products
)
SELECT child_table, key_column, parent_table,
       count(*) AS child_rows,
       count(*) - count(key) AS null_key_rows,
       count(key) FILTER (NOT known) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT known) AS orphan_keys
FROM links
GROUP BY ALL
