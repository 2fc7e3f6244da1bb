SELECT customer_group,
       count(*) AS customer_count,
       round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS percentage
FROM person_totals
GROUP BY customer_group
