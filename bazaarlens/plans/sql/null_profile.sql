WITH counts (table_name, row_count, value_counts) AS (
    SELECT 'shop_orders', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_orders)
    UNION ALL
    SELECT 'shop_customers', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_customers)
    UNION ALL
    SELECT 'order_items', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM order_items)
    UNION ALL
    SELECT 'order_payments', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM order_payments)
    UNION ALL
    SELECT 'order_reviews', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM order_reviews)
    UNION ALL
    SELECT 'products', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM products)
    UNION ALL
    SELECT 'sellers', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM sellers)
    UNION ALL
    SELECT 'category_translation', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM category_translation)
    UNION ALL
    SELECT 'geolocation', n, [*COLUMNS(* EXCLUDE (n))]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM geolocation)
)
SELECT table_name, column_name,
       ordinal_position AS column_position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(data_type) END AS data_type,
       row_count,
       row_count - value_counts[ordinal_position] AS null_count
FROM counts
JOIN information_schema.columns USING (table_name)
