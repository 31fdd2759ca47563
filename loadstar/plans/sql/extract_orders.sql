-- The orders table split from the cleaned export, one row per order_id as first seen.
WITH
SQL__SPLIT_TABLES
SELECT * FROM x_orders ORDER BY order_id
