-- Income bracket per member.
SELECT customer_id, income,
       CASE WHEN income < 30000 THEN 'Low Income' WHEN income < 60000 THEN 'Lower-Mid Income'
            WHEN income < 80000 THEN 'Upper-Mid Income' WHEN income IS NOT NULL THEN 'High Income' END
         AS income_bucket
FROM members
