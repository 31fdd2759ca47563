-- Age band per member after clearing the marker 118.
SELECT customer_id, a AS age,
       CASE WHEN a < 25 THEN 'Under 25' WHEN a < 35 THEN '25–34' WHEN a < 45 THEN '35–44'
            WHEN a < 55 THEN '45–54' WHEN a < 65 THEN '55–64' WHEN a IS NOT NULL THEN '65+' END AS age_group
FROM (SELECT customer_id, NULLIF(age, 118) AS a FROM members)
