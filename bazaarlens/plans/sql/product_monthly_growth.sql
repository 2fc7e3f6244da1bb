SELECT product_id, month, revenue, growth
FROM product_months
