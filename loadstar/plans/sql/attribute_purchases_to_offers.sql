-- Each purchase with the customer's latest view of an offer that was still valid.
WITH ev AS (SELECT DISTINCT * FROM offer_events),
v AS (SELECT e.event_id, e.customer_id, e.offer_id, e.time, o.duration
      FROM ev e JOIN offers o ON e.offer_id = o.offer_id WHERE e.event_type = 'offer viewed')
SELECT t.event_id, t.customer_id, t.time, v.event_id AS view_event_id, v.offer_id
FROM ev t LEFT JOIN v ON v.customer_id = t.customer_id AND t.time BETWEEN v.time AND v.time + v.duration
WHERE t.event_type = 'transaction'
QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY v.time DESC NULLS LAST, v.event_id DESC) = 1
