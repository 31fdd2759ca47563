-- Per offer: completions, and those with or without an earlier view of the offer by the same member.
WITH ev AS (SELECT DISTINCT * FROM offer_events WHERE offer_id IS NOT NULL),
fv AS (SELECT customer_id, offer_id, min(time) AS first_view FROM ev WHERE event_type = 'offer viewed' GROUP BY 1, 2),
c AS (SELECT e.offer_id, fv.first_view IS NOT NULL AND fv.first_view <= e.time AS seen
      FROM ev e LEFT JOIN fv ON fv.customer_id = e.customer_id AND fv.offer_id = e.offer_id
      WHERE e.event_type = 'offer completed')
SELECT offer_id, CAST(count(*) AS BIGINT) AS completions,
       CAST(count(*) FILTER (WHERE seen) AS BIGINT) AS completed_after_view,
       CAST(count(*) FILTER (WHERE NOT seen) AS BIGINT) AS completed_without_view
FROM c GROUP BY offer_id
