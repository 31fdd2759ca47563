-- Purchases and distinct purchasers per hour of day.
SELECT CAST(time % 24 AS SMALLINT) AS hour_of_day, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM (SELECT DISTINCT * FROM offer_events) WHERE event_type = 'transaction' GROUP BY 1
