-- The products table split from the cleaned export, one row per product_id as first seen.
WITH
SQL__SPLIT_TABLES
SELECT * FROM x_products ORDER BY product_id
