-- The items with their price and freight in whole cents.
SELECT *, round(price * 100)::BIGINT AS cents, round(freight_value * 100)::BIGINT AS freight_cents
FROM order_items
