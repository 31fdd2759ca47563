-- Per member: purchases, offer responses, first and last purchase time.
WITH e AS (SELECT customer_id,
  count(*) FILTER (WHERE event_type = 'transaction') AS t,
  count(*) FILTER (WHERE event_type = 'offer received') AS r,
  count(*) FILTER (WHERE event_type = 'offer viewed') AS v,
  count(*) FILTER (WHERE event_type = 'offer completed') AS k,
  min(time) FILTER (WHERE event_type = 'transaction') AS ft,
  max(time) FILTER (WHERE event_type = 'transaction') AS lt
  FROM (SELECT DISTINCT * FROM offer_events) GROUP BY 1)
SELECT m.customer_id, CAST(coalesce(t, 0) AS BIGINT) AS transactions, CAST(coalesce(r, 0) AS BIGINT) AS offers_received,
       CAST(coalesce(v, 0) AS BIGINT) AS offers_viewed, CAST(coalesce(k, 0) AS BIGINT) AS offers_completed,
       ft AS first_transaction, lt AS last_transaction
FROM members m LEFT JOIN e ON e.customer_id = m.customer_id
