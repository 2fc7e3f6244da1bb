SELECT order_id, split, label, class_weight
FROM labelled_orders
JOIN label_weights USING (label)
