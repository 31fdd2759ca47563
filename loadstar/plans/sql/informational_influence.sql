-- Informational offers: views, and distinct same-customer transactions inside [view, view + duration].
WITH ev AS (SELECT DISTINCT * FROM offer_events),
v AS (SELECT e.event_id, e.customer_id, e.offer_id, e.time, o.duration, o.offer_type
      FROM ev e JOIN offers o ON e.offer_id = o.offer_id
      WHERE e.event_type = 'offer viewed' AND o.offer_type = 'informational'),
t AS (SELECT event_id, customer_id, time FROM ev WHERE event_type = 'transaction'),
vc AS (SELECT offer_id, count(*) AS total_viewed FROM v GROUP BY offer_id),
ic AS (SELECT v.offer_id, count(DISTINCT t.event_id) AS influenced
       FROM v JOIN t ON v.customer_id = t.customer_id AND t.time BETWEEN v.time AND v.time + v.duration
       GROUP BY v.offer_id)
SELECT o.offer_id, o.offer_type, o.duration AS offer_duration_hours,
       CAST(vc.total_viewed AS BIGINT) AS total_viewed,
       CAST(coalesce(ic.influenced, 0) AS BIGINT) AS influenced_transactions,
       CAST(((200 * coalesce(ic.influenced, 0) + vc.total_viewed) // (2 * vc.total_viewed)) * 0.01
            AS DECIMAL(10,2)) AS transactions_per_view
FROM vc JOIN offers o ON o.offer_id = vc.offer_id LEFT JOIN ic ON ic.offer_id = vc.offer_id
ORDER BY influenced_transactions DESC, o.offer_id
