SELECT * EXCLUDE (received_at, readable, purchased_at, cents)
FROM decoded_messages
