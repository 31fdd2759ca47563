-- Every informational view with each same-customer transaction in its window; unmatched views once.
WITH ev AS (SELECT DISTINCT * FROM offer_events),
v AS (SELECT e.event_id, e.customer_id, e.offer_id, e.time, o.duration
      FROM ev e JOIN offers o ON e.offer_id = o.offer_id
      WHERE e.event_type = 'offer viewed' AND o.offer_type = 'informational'),
t AS (SELECT event_id, customer_id, time FROM ev WHERE event_type = 'transaction')
SELECT v.event_id AS view_event_id, t.event_id AS transaction_event_id, v.customer_id, v.offer_id,
       v.time AS view_time, t.time AS transaction_time
FROM v LEFT JOIN t ON v.customer_id = t.customer_id AND t.time BETWEEN v.time AND v.time + v.duration
