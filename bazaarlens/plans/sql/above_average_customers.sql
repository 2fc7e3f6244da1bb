SELECT customer_unique_id, total / 100 AS total_spending
FROM person_totals
QUALIFY total * count(total) OVER () > sum(total) OVER ()
