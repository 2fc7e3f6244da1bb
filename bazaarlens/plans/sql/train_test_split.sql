SELECT order_id, label, split
FROM labelled_orders
