-- The event table after streaming the whole log: each event_id once.
SELECT DISTINCT event_id, customer_id, offer_id, event_type, time, logged_at FROM offer_events
