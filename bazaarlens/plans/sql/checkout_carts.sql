SELECT cart_id, product_id, product_category_name, cents / 100 AS price, customer_city, payment_type
FROM checkouts
