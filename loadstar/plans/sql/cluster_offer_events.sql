-- The distinct events, columns unchanged.
SELECT DISTINCT event_id, customer_id, offer_id, event_type, time, logged_at FROM offer_events
