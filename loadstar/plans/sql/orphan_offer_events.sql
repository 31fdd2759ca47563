-- Events naming a member or an offer that does not exist.
WITH ev AS (SELECT DISTINCT * FROM offer_events)
SELECT event_id, 'customer' AS fk_name, customer_id AS missing_id FROM ev
WHERE customer_id NOT IN (SELECT customer_id FROM members)
UNION ALL
SELECT event_id, 'offer', offer_id FROM ev
WHERE offer_id IS NOT NULL AND offer_id NOT IN (SELECT offer_id FROM offers)
