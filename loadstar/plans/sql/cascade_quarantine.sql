-- Rejected rows when rejected parents reject their children.
WITH
SQL__SPLIT_TABLES
,
SQL__CASCADE_TABLES
SELECT 'warehouses' AS table_name, coalesce(CAST(warehouse_id AS VARCHAR), '') AS key_value, reasons FROM j_warehouses WHERE len(reasons) > 0
UNION ALL
SELECT 'carriers' AS table_name, coalesce(CAST(carrier_id AS VARCHAR), '') AS key_value, reasons FROM j_carriers WHERE len(reasons) > 0
UNION ALL
SELECT 'products' AS table_name, coalesce(CAST(product_id AS VARCHAR), '') AS key_value, reasons FROM j_products WHERE len(reasons) > 0
UNION ALL
SELECT 'customers' AS table_name, coalesce(CAST(customer_id AS VARCHAR), '') AS key_value, reasons FROM j_customers WHERE len(reasons) > 0
UNION ALL
SELECT 'orders' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_date AS VARCHAR), '') AS key_value, reasons FROM j_orders WHERE len(reasons) > 0
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, reasons FROM j_order_items WHERE len(reasons) > 0
UNION ALL
SELECT 'shipments' AS table_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, reasons FROM j_shipments WHERE len(reasons) > 0
