-- Cents paid for delivered orders per purchase quarter.
SELECT year(order_purchase_timestamp)::INT AS year,
       quarter(order_purchase_timestamp)::INT AS quarter,
       sum(cents) AS total
FROM typed_orders
JOIN payment_cents USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
