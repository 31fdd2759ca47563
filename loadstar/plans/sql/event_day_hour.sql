-- Campaign day and hour of day of every event (quotient truncated toward zero).
SELECT event_id, time, CAST(trunc(time / 24) AS SMALLINT) AS day, CAST(time % 24 AS SMALLINT) AS hour_of_day
FROM (SELECT DISTINCT * FROM offer_events)
