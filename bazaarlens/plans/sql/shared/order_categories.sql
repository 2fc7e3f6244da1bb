-- One row per reviewed order and categorical feature.
SELECT order_id, split,
       unnest([1, 2, 3, 4, 5]) AS block,
       unnest(['order_status', 'payment_type', 'customer_state', 'seller_state',
               'product_category_name_english']) AS feature,
       unnest([f.order_status, payment_type, customer_state, seller_state,
               product_category_name_english]) AS category
FROM model_features AS f
JOIN labelled_orders USING (order_id)
