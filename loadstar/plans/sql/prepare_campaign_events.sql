-- Distinct events without orphans, with day, hour of day and interval seconds.
WITH ev AS (SELECT DISTINCT * FROM offer_events),
o AS (
SQL_ORPHAN_OFFER_EVENTS
)
SELECT event_id, customer_id, offer_id, event_type, time, logged_at,
       CAST(trunc(time / 24) AS SMALLINT) AS day, CAST(time % 24 AS SMALLINT) AS hour_of_day,
       CAST(time AS BIGINT) * 3600 AS interval_seconds
FROM ev WHERE event_id NOT IN (SELECT event_id FROM o)
