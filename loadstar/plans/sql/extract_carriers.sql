-- The carriers table split from the cleaned export, one row per carrier_id as first seen.
WITH
SQL__SPLIT_TABLES
SELECT * FROM x_carriers ORDER BY carrier_id
