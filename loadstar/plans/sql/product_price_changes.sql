-- Products sold at more than one unit price, with the catalog's first-seen price.
WITH
SQL__SPLIT_TABLES
, g AS (SELECT product_id, count(DISTINCT unit_price) AS d, min(unit_price) AS lo, max(unit_price) AS hi
   FROM x_order_items WHERE product_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1 HAVING count(DISTINCT unit_price) >= 2)
SELECT g.product_id, CAST(d AS BIGINT) AS distinct_prices, lo AS min_price, hi AS max_price, p.unit_price AS catalog_price
FROM g LEFT JOIN x_products p ON p.product_id = g.product_id
