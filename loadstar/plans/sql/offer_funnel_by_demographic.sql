-- Offer funnel per offer, age band and income bracket of known members.
WITH m AS (SELECT customer_id,
        CASE WHEN a < 25 THEN 'Under 25' WHEN a < 35 THEN '25–34' WHEN a < 45 THEN '35–44'
             WHEN a < 55 THEN '45–54' WHEN a < 65 THEN '55–64' WHEN a IS NOT NULL THEN '65+' END AS age_group,
        CASE WHEN income < 30000 THEN 'Low Income' WHEN income < 60000 THEN 'Lower-Mid Income'
             WHEN income < 80000 THEN 'Upper-Mid Income' WHEN income IS NOT NULL THEN 'High Income' END AS income_bucket
      FROM (SELECT customer_id, NULLIF(age, 118) AS a, income FROM members)),
c AS (SELECT e.offer_id, m.age_group, m.income_bucket,
        count(*) FILTER (WHERE event_type = 'offer received') AS r,
        count(*) FILTER (WHERE event_type = 'offer viewed') AS v,
        count(*) FILTER (WHERE event_type = 'offer completed') AS k
      FROM (SELECT DISTINCT * FROM offer_events) e JOIN m ON m.customer_id = e.customer_id
      WHERE e.offer_id IN (SELECT offer_id FROM offers) GROUP BY ALL)
SELECT offer_id, age_group, income_bucket, CAST(r AS BIGINT) AS total_received, CAST(v AS BIGINT) AS total_viewed,
       CAST(k AS BIGINT) AS total_completed,
       CAST(((20000 * k + r) // (2 * NULLIF(r, 0))) * 0.01 AS DECIMAL(10,2)) AS completion_rate_pct
FROM c
