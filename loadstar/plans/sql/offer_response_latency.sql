-- Per offer: hours from a member's first receipt to first view and to first completion.
WITH j AS (
SQL_CUSTOMER_OFFER_JOURNEY
)
SELECT offer_id,
       CAST(count(first_viewed) AS BIGINT) AS viewed_pairs,
       avg(first_viewed - first_received) AS avg_hours_to_view,
       CAST(median(first_viewed - first_received) AS DOUBLE) AS median_hours_to_view,
       CAST(count(first_completed) AS BIGINT) AS completed_pairs,
       avg(first_completed - first_received) AS avg_hours_to_complete,
       CAST(median(first_completed - first_received) AS DOUBLE) AS median_hours_to_complete
FROM j GROUP BY offer_id
