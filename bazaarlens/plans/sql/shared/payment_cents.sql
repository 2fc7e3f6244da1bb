-- The payments with their value in whole cents.
SELECT *, round(payment_value * 100)::BIGINT AS cents
FROM order_payments
