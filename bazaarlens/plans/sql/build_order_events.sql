SELECT *
FROM checkout_events
