SELECT seller_state, seller_id,
       sum(cents) / 100 AS revenue,
       (row_number() OVER best)::INT AS ranking
FROM item_cents
JOIN sellers USING (seller_id)
GROUP BY seller_state, seller_id
WINDOW best AS (PARTITION BY seller_state ORDER BY sum(cents) DESC NULLS LAST, seller_id)
QUALIFY ranking <= 3
