SELECT date_trunc('hour', received_at) AS hour_start,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN purchased_at IS NULL THEN 'bad_time'
            WHEN price IS NULL OR freight_value IS NULL OR payment_value IS NULL THEN 'bad_amount'
            WHEN round(price * 100) + round(freight_value * 100) <> cents THEN 'wrong_total'
            ELSE 'ok' END AS outcome,
       count(*) AS message_count
FROM decoded_messages
GROUP BY ALL
