-- Everything that is known about each reviewed order.
SELECT *, coalesce(customer_state = seller_state, false)::DOUBLE AS same_customer_seller_state
FROM labelled_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN payment_summary USING (order_id)
LEFT JOIN item_summary USING (order_id)
