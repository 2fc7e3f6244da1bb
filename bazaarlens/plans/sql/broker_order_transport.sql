SELECT * EXCLUDE (message_id, received_at, readable, purchased_at, cents)
FROM decoded_messages
WHERE readable
