SELECT DISTINCT * EXCLUDE (message_id, received_at, readable, purchased_at, cents)
FROM decoded_messages
WHERE order_id IS NOT NULL
