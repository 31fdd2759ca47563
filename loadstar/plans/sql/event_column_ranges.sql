-- Extremes of time, logging time and event id over the delivered log.
SELECT min(time) AS min_time, max(time) AS max_time, min(logged_at) AS min_logged_at,
       max(logged_at) AS max_logged_at, min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM offer_events
