-- Events and distinct customers per campaign day and event type.
SELECT CAST(trunc(time / 24) AS SMALLINT) AS day, event_type, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM (SELECT DISTINCT * FROM offer_events) GROUP BY 1, 2
