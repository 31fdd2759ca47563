-- Customers who order again, by the month of their first order and the months since.
WITH
SQL__SPLIT_TABLES
, o AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS ordered FROM x_orders
   WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(ordered) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, count(*) AS n FROM f GROUP BY 1),
g AS (SELECT cohort, date_diff('month', cohort, ordered) AS since, count(*) AS active FROM o JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort AS cohort_month, CAST(since AS INTEGER) AS months_since, CAST(n AS BIGINT) AS cohort_size,
       CAST(active AS BIGINT) AS active_customers, CAST(((20000 * active + n) // (2 * n)) * 0.01 AS DECIMAL(10,2)) AS retention_pct
FROM g JOIN s USING (cohort)
