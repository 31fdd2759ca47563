-- The twenty customers with the highest order-line value.
WITH
SQL__SPLIT_TABLES
, s AS (SELECT o.customer_id, count(DISTINCT i.order_id) AS orders, sum(i.line_total) AS spend
   FROM x_order_items i JOIN x_orders o ON o.order_id = i.order_id
   WHERE o.customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id) AS rk FROM s)
SELECT CAST(rk AS INTEGER) AS rank, r.customer_id, c.customer_name, CAST(orders AS BIGINT) AS orders,
       CAST(spend AS DECIMAL(22,2)) AS spend
FROM r LEFT JOIN x_customers c ON c.customer_id = r.customer_id WHERE rk <= 20 ORDER BY rk
