-- Price periods per product: the most frequent price of each day, equal neighbours joined.
WITH
SQL__SPLIT_TABLES
, priced AS (SELECT product_id, order_date, unit_price, count(*) AS n FROM x_order_items
   WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_price >= 0 GROUP BY ALL),
days AS (SELECT product_id, order_date, arg_min(unit_price, (-n, unit_price)) AS unit_price, sum(n) AS n FROM priced GROUP BY 1, 2),
marked AS (SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date) IS DISTINCT FROM unit_price AS changed FROM days),
numbered AS (SELECT *, count_if(changed) OVER (PARTITION BY product_id ORDER BY order_date) AS period FROM marked),
periods AS (SELECT product_id, period, min(order_date) AS valid_from, any_value(unit_price) AS unit_price, sum(n) AS n FROM numbered GROUP BY 1, 2)
SELECT product_id, valid_from, CAST(lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS DATE) AS valid_to,
       unit_price, CAST(n AS BIGINT) AS order_lines
FROM periods
