SELECT date_trunc('hour', received_at) AS hour_start,
       regexp_replace(coalesce(product_category_name_english, ''), '^ *$', 'Unknown')
           AS product_category_name_english,
       count(DISTINCT message_id) AS total_orders,
       count(*) AS product_lines
FROM (
    SELECT message_id, received_at,
           unnest(string_split(product_category_name, ', ')) AS product_category_name
    FROM decoded_messages
    WHERE order_id IS NOT NULL
)
LEFT JOIN category_translation USING (product_category_name)
GROUP BY 1, 2
