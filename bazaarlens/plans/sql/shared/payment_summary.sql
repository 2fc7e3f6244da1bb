-- The payments of each order.
SELECT order_id,
       sum(cents) / 100 AS payment_value_total,
       avg(cents) / 100 AS payment_value_avg,
       max(payment_installments) AS payment_installments_max,
       count(*) AS payment_count,
       first(payment_type ORDER BY payment_sequential) FILTER (payment_type IS NOT NULL)
           AS payment_type
FROM payment_cents
GROUP BY order_id
