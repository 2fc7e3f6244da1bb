-- The orders with their times parsed.
SELECT order_id, customer_id, order_status,
       try_strptime(
           regexp_extract(COLUMNS('_(timestamp|at|date)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
           '%Y-%m-%d %H:%M:%S')
FROM shop_orders
