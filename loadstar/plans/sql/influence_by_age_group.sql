-- Informational influence per offer and viewer age band (unknown members: null band).
WITH ev AS (SELECT DISTINCT * FROM offer_events),
m AS (SELECT customer_id,
        CASE WHEN a < 25 THEN 'Under 25' WHEN a < 35 THEN '25–34' WHEN a < 45 THEN '35–44'
             WHEN a < 55 THEN '45–54' WHEN a < 65 THEN '55–64' WHEN a IS NOT NULL THEN '65+' END AS age_group
      FROM (SELECT customer_id, NULLIF(age, 118) AS a FROM members)),
v AS (SELECT e.event_id, e.customer_id, e.offer_id, e.time, o.duration, m.age_group
      FROM ev e JOIN offers o ON e.offer_id = o.offer_id LEFT JOIN m ON m.customer_id = e.customer_id
      WHERE e.event_type = 'offer viewed' AND o.offer_type = 'informational'),
t AS (SELECT event_id, customer_id, time FROM ev WHERE event_type = 'transaction'),
vc AS (SELECT offer_id, age_group, count(*) AS total_viewed FROM v GROUP BY ALL),
ic AS (SELECT v.offer_id, v.age_group, count(DISTINCT t.event_id) AS influenced
       FROM v JOIN t ON v.customer_id = t.customer_id AND t.time BETWEEN v.time AND v.time + v.duration
       GROUP BY ALL)
SELECT vc.offer_id, vc.age_group, CAST(vc.total_viewed AS BIGINT) AS total_viewed,
       CAST(coalesce(ic.influenced, 0) AS BIGINT) AS influenced_transactions,
       CAST(((200 * coalesce(ic.influenced, 0) + vc.total_viewed) // (2 * vc.total_viewed)) * 0.01
            AS DECIMAL(10,2)) AS transactions_per_view
FROM vc LEFT JOIN ic ON ic.offer_id = vc.offer_id AND ic.age_group IS NOT DISTINCT FROM vc.age_group
