-- Orders and distinct ordering customers per warehouse and order month.
WITH
SQL__SPLIT_TABLES
SELECT warehouse_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS approx_customers
FROM x_orders GROUP BY 1, 2
