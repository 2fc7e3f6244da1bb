-- The test orders with the punctuality rule's score and prediction, and their totals in cents.
SELECT *,
       coalesce(-delay, 0) AS score,
       (score >= 0)::DOUBLE AS prediction,
       round(payment_value_total * 100)::BIGINT AS paid,
       round(price_total * 100)::BIGINT AS priced,
       round(freight_value_total * 100)::BIGINT AS freight
FROM reviewed_facts
WHERE split = 'test'
