-- The order_items table after upserting the later export: its first row per order_item_id wins.
WITH
SQL__SPLIT_TABLES
,
SQL__SPLIT_TABLES {export_lines=export_updates, x_=y_, c=cu}
SELECT * FROM x_order_items a WHERE NOT EXISTS (SELECT 1 FROM y_order_items b WHERE b.order_item_id IS NOT DISTINCT FROM a.order_item_id)
UNION ALL
SELECT * FROM y_order_items
