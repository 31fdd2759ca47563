-- Per member and offer: counts and first time of receipt, view and completion.
SELECT customer_id, offer_id,
  CAST(count(*) FILTER (WHERE event_type = 'offer received') AS BIGINT) AS received_count,
  CAST(count(*) FILTER (WHERE event_type = 'offer viewed') AS BIGINT) AS viewed_count,
  CAST(count(*) FILTER (WHERE event_type = 'offer completed') AS BIGINT) AS completed_count,
  min(time) FILTER (WHERE event_type = 'offer received') AS first_received,
  min(time) FILTER (WHERE event_type = 'offer viewed') AS first_viewed,
  min(time) FILTER (WHERE event_type = 'offer completed') AS first_completed
FROM (SELECT DISTINCT * FROM offer_events) WHERE offer_id IS NOT NULL GROUP BY 1, 2
