-- Members of unknown age are deleted only if none of them has events.
WITH b AS (SELECT customer_id FROM members WHERE age = 118 AND customer_id IN (SELECT customer_id FROM offer_events)),
refused AS (SELECT count(*) > 0 AS r FROM b)
SELECT m.customer_id,
       CASE WHEN m.customer_id IN (SELECT customer_id FROM b) THEN 'blocked'
            WHEN m.age = 118 AND NOT (SELECT r FROM refused) THEN 'deleted' ELSE 'kept' END AS status
FROM members m
