-- The checked-out carts with the form of their last line.
SELECT cart_id,
       string_agg(product_id, ', ' ORDER BY line_no) AS product_id,
       string_agg(coalesce(product_category_name, ''), ', ' ORDER BY line_no)
           AS product_category_name,
       sum(round(price * 100)::BIGINT * qty) AS cents,
       last(customer_id ORDER BY line_no) AS customer_id,
       last(customer_city ORDER BY line_no) AS customer_city,
       last(payment_type ORDER BY line_no) AS payment_type,
       last(freight_value ORDER BY line_no) AS freight_value,
       last(checked_out_at ORDER BY line_no) AS checked_out_at
FROM cart_lines
WHERE qty > 0 AND checked_out_at IS NOT NULL
GROUP BY cart_id
