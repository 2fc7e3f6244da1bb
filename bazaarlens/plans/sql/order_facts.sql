SELECT order_id, order_status, customer_unique_id, customer_state, seller_state,
       same_customer_seller_state, payment_count, payment_value_total,
       item_count, price_total, freight_value_total, review_score
FROM reviewed_facts
