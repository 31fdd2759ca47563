-- Distinct events per event type.
SELECT event_type, CAST(count(*) AS BIGINT) AS event_count FROM (SELECT DISTINCT * FROM offer_events) GROUP BY 1
