-- Distinct events per campaign day and type after streaming the whole log.
SELECT CAST(trunc(time / 24) AS SMALLINT) AS day, event_type, CAST(count(*) AS BIGINT) AS event_count
FROM (SELECT DISTINCT * FROM offer_events) GROUP BY 1, 2
