-- The shipments table after upserting the later export: its first row per shipment_id wins.
WITH
SQL__SPLIT_TABLES
,
SQL__SPLIT_TABLES {export_lines=export_updates, x_=y_, c=cu}
SELECT * FROM x_shipments a WHERE NOT EXISTS (SELECT 1 FROM y_shipments b WHERE b.shipment_id IS NOT DISTINCT FROM a.shipment_id)
UNION ALL
SELECT * FROM y_shipments
