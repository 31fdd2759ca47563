-- Order lines dated unlike their order, or whose total is not quantity times price.
WITH
SQL__SPLIT_TABLES
SELECT i.order_item_id, 'date_mismatch' AS issue, CAST(i.order_date AS VARCHAR) AS line_value,
       CAST(o.order_date AS VARCHAR) AS expected_value
FROM x_order_items i JOIN x_orders o ON o.order_id = i.order_id
WHERE i.order_date IS NOT NULL AND o.order_date IS NOT NULL AND i.order_date <> o.order_date
UNION ALL
SELECT order_item_id, 'total_mismatch', CAST(line_total AS VARCHAR), CAST(quantity * unit_price AS VARCHAR)
FROM x_order_items
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL AND line_total <> quantity * unit_price
