SELECT seller_state, seller_id, seller_city, revenue, late_rate
FROM (
    SELECT seller_state, seller_id, seller_city, sum(cents) / 100 AS revenue
    FROM item_cents
    JOIN sellers USING (seller_id)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT customer_state AS seller_state, round(10000 * sum(late) / count(*)) / 100 AS late_rate
    FROM timed_orders
    JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered' AND late IS NOT NULL
    GROUP BY ALL
) USING (seller_state)
QUALIFY row_number()
    OVER (PARTITION BY seller_state ORDER BY revenue DESC NULLS LAST, seller_id) = 1
