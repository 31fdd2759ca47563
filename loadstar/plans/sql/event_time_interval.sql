-- Hour offset of every event as an interval and in seconds.
SELECT event_id, time, to_hours(time) AS time_interval, CAST(time AS BIGINT) * 3600 AS interval_seconds
FROM (SELECT DISTINCT * FROM offer_events)
