SELECT purchase_date,
       coalesce(sum(cents) FILTER (NOT live), 0) / 100 AS batch_revenue,
       coalesce(sum(cents) FILTER (live), 0) / 100 AS live_revenue,
       coalesce(sum(cents), 0) / 100 AS total_revenue
FROM (
    SELECT order_purchase_timestamp::DATE AS purchase_date, cents, false AS live
    FROM typed_orders
    JOIN payment_cents USING (order_id)
    UNION ALL
    SELECT purchased_at::DATE, cents, true
    FROM decoded_messages
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
)
WHERE purchase_date IS NOT NULL
GROUP BY purchase_date
