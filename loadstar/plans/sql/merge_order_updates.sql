-- The orders table after upserting the later export: its first row per order_id wins.
WITH
SQL__SPLIT_TABLES
,
SQL__SPLIT_TABLES {export_lines=export_updates, x_=y_, c=cu}
SELECT * FROM x_orders a WHERE NOT EXISTS (SELECT 1 FROM y_orders b WHERE b.order_id IS NOT DISTINCT FROM a.order_id)
UNION ALL
SELECT * FROM y_orders
