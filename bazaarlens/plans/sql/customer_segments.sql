SELECT customer_unique_id, total / 100 AS spending, customer_group
FROM person_totals
