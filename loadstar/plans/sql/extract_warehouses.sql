-- The warehouses table split from the cleaned export, one row per warehouse_id as first seen.
WITH
SQL__SPLIT_TABLES
SELECT * FROM x_warehouses ORDER BY warehouse_id
