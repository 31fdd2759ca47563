-- Purchases after views of an offer and in an equally long time before.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, customer_id, offer_id, event_type, time FROM offer_events ORDER BY event_id),
v AS (SELECT e.event_id, e.customer_id, e.time, o.offer_id, o.offer_type, o.duration FROM e JOIN offers o ON o.offer_id = e.offer_id
   WHERE event_type = 'offer viewed' AND time - duration - 1 >= 0 AND time + duration <= 719),
p AS (SELECT v.event_id, v.offer_id, v.offer_type, count(t.event_id) FILTER (WHERE t.time < v.time) AS before,
          count(t.event_id) FILTER (WHERE t.time >= v.time) AS after
   FROM v LEFT JOIN e t ON t.customer_id = v.customer_id AND t.event_type = 'transaction'
        AND t.time BETWEEN v.time - v.duration - 1 AND v.time + v.duration
   GROUP BY 1, 2, 3),
s AS (SELECT offer_id, offer_type, count(*) AS views, CAST(sum(before) AS BIGINT) AS b, CAST(sum(after) AS BIGINT) AS a FROM p GROUP BY 1, 2)
SELECT offer_id, offer_type, CAST(views AS BIGINT) AS views, b AS purchases_before, a AS purchases_after,
       CAST(sign(a - b) * ((20000 * abs(a - b) + b) // (2 * NULLIF(b, 0))) * 0.01 AS DECIMAL(12,2)) AS lift_pct
FROM s
