-- The shipments table split from the cleaned export, one row per shipment_id as first seen.
WITH
SQL__SPLIT_TABLES
SELECT * FROM x_shipments ORDER BY shipment_id
