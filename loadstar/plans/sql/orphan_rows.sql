-- Split-table rows whose foreign key finds no parent.
WITH
SQL__SPLIT_TABLES
SELECT 'orders' AS table_name, 'customer_id' AS fk_name, coalesce(CAST(ch.order_id AS VARCHAR), '') || '|' || coalesce(CAST(ch.order_date AS VARCHAR), '') AS key_value, 'error' AS severity FROM x_orders ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM x_customers p WHERE p.customer_id = ch.customer_id)
UNION ALL
SELECT 'orders' AS table_name, 'warehouse_id' AS fk_name, coalesce(CAST(ch.order_id AS VARCHAR), '') || '|' || coalesce(CAST(ch.order_date AS VARCHAR), '') AS key_value, 'error' AS severity FROM x_orders ch WHERE ch.warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM x_warehouses p WHERE p.warehouse_id = ch.warehouse_id)
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,order_date' AS fk_name, coalesce(CAST(ch.order_item_id AS VARCHAR), '') AS key_value, 'error' AS severity FROM x_order_items ch WHERE ch.order_id IS NOT NULL AND ch.order_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM x_orders p WHERE p.order_id = ch.order_id AND p.order_date = ch.order_date)
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS fk_name, coalesce(CAST(ch.order_item_id AS VARCHAR), '') AS key_value, 'error' AS severity FROM x_order_items ch WHERE ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM x_products p WHERE p.product_id = ch.product_id)
UNION ALL
SELECT 'shipments' AS table_name, 'carrier_id' AS fk_name, coalesce(CAST(ch.shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ch.ship_date AS VARCHAR), '') AS key_value, 'error' AS severity FROM x_shipments ch WHERE ch.carrier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM x_carriers p WHERE p.carrier_id = ch.carrier_id)
UNION ALL
SELECT 'shipments' AS table_name, 'order_id' AS fk_name, coalesce(CAST(ch.shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ch.ship_date AS VARCHAR), '') AS key_value, 'warning' AS severity FROM x_shipments ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM x_orders p WHERE p.order_id = ch.order_id)
