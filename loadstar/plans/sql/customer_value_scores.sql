-- Customers scored from 1 to 5 on their last order, number of orders and spend.
WITH
SQL__SPLIT_TABLES
, t AS (SELECT order_id, sum(line_total) AS total FROM x_order_items GROUP BY 1),
v AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS orders, coalesce(sum(total), 0) AS spend
   FROM x_orders o LEFT JOIN t ON t.order_id = o.order_id
   WHERE customer_id IS NOT NULL AND o.order_id IS NOT NULL GROUP BY 1)
SELECT customer_id, last_order_date, CAST(orders AS BIGINT) AS orders, CAST(spend AS DECIMAL(22,2)) AS spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM v
