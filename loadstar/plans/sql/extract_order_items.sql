-- The order_items table split from the cleaned export, one row per order_item_id as first seen.
WITH
SQL__SPLIT_TABLES
SELECT * FROM x_order_items ORDER BY order_item_id
