-- The 32 model features of every order.
SELECT order_id,
       payment_value_total, payment_value_avg,
       COLUMNS(['payment_installments_max', 'payment_count'])::DOUBLE,
       COLUMNS(['item_count', 'distinct_product_count', 'distinct_seller_count'])::DOUBLE,
       price_total, price_avg, freight_value_total, freight_value_avg, freight_ratio,
       COLUMNS('^product_.*_avg$'),
       delivery_days, estimated_delivery_days, delivery_delay_days, approval_hours,
       is_late_delivery, has_delivery_info,
       coalesce(customer_state = seller_state, false)::DOUBLE AS same_customer_seller_state,
       purchase_year, purchase_month, purchase_dayofweek,
       regexp_replace(
           coalesce(COLUMNS('^(order_status|payment_type|customer_state|seller_state)$'), ''),
           '^ *$', 'Unknown'),
       regexp_replace(coalesce(product_category_name_english, ''), '^ *$', 'Unknown')
           AS product_category_name_english
FROM shop_orders
JOIN time_features USING (order_id)
LEFT JOIN payment_summary USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN item_summary USING (order_id)
