SELECT product_id, left(product_id, 8) AS product_label, month, revenue, growth
FROM product_months
WHERE product_id IN (
    SELECT product_id
    FROM item_cents
    JOIN shop_orders USING (order_id)
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    ORDER BY coalesce(sum(cents), 0) DESC, product_id
    LIMIT 5
)
