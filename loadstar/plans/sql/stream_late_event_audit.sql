-- Events logged more than a day after campaign start plus their hour offset.
WITH ev AS (SELECT DISTINCT * FROM offer_events),
l AS (SELECT *, date_diff('second', TIMESTAMP '2025-03-03 00:00:00' + to_hours(time), logged_at) AS lateness_seconds FROM ev)
SELECT event_id, customer_id, event_type, time, logged_at, CAST(lateness_seconds AS BIGINT) AS lateness_seconds
FROM l WHERE lateness_seconds > 86400
