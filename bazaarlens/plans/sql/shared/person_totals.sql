-- What each person has paid, and the segment that puts them in.
SELECT customer_unique_id,
       sum(cents) AS total,
       CASE WHEN total >= 100000 THEN 'VIP' WHEN total >= 50000 THEN 'Regular' ELSE 'Normal' END
           AS customer_group
FROM shop_customers
JOIN shop_orders USING (customer_id)
JOIN payment_cents USING (order_id)
GROUP BY customer_unique_id
