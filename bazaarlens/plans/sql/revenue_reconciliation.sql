SELECT order_id,
       payments.total / 100 AS paid,
       items.total / 100 AS billed,
       (coalesce(payments.total, 0) - coalesce(items.total, 0)) / 100 AS difference,
       CASE WHEN paid IS NULL THEN 'no_payments'
            WHEN billed IS NULL THEN 'no_items'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS finding
FROM (SELECT order_id, sum(coalesce(cents, 0)) AS total FROM payment_cents GROUP BY ALL) AS payments
FULL JOIN (
    SELECT order_id, sum(coalesce(cents, 0) + coalesce(freight_cents, 0)) AS total
    FROM item_cents
    GROUP BY ALL
) AS items USING (order_id)
WHERE payments.total IS DISTINCT FROM items.total
