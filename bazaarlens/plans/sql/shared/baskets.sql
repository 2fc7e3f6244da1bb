-- The distinct products of each order, with the number of orders that have the product.
SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
