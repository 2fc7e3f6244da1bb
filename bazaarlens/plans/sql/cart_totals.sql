SELECT cart_id,
       units::BIGINT AS units,
       cents / 100 AS subtotal,
       units * 1250 / 100 AS estimated_freight,
       (cents + units * 1250) / 100 AS total
FROM (
    SELECT cart_id,
           coalesce(sum(qty) FILTER (qty > 0), 0) AS units,
           coalesce(sum(round(price * 100)::BIGINT * qty) FILTER (qty > 0), 0) AS cents
    FROM cart_lines
    GROUP BY cart_id
)
