-- Required columns left empty in the split tables.
WITH
SQL__SPLIT_TABLES
SELECT 'warehouses' AS table_name, coalesce(CAST(warehouse_id AS VARCHAR), '') AS key_value, 'warehouse_id' AS column_name FROM x_warehouses WHERE warehouse_id IS NULL
UNION ALL
SELECT 'warehouses' AS table_name, coalesce(CAST(warehouse_id AS VARCHAR), '') AS key_value, 'warehouse_name' AS column_name FROM x_warehouses WHERE warehouse_name IS NULL
UNION ALL
SELECT 'warehouses' AS table_name, coalesce(CAST(warehouse_id AS VARCHAR), '') AS key_value, 'warehouse_city' AS column_name FROM x_warehouses WHERE warehouse_city IS NULL
UNION ALL
SELECT 'warehouses' AS table_name, coalesce(CAST(warehouse_id AS VARCHAR), '') AS key_value, 'warehouse_region' AS column_name FROM x_warehouses WHERE warehouse_region IS NULL
UNION ALL
SELECT 'carriers' AS table_name, coalesce(CAST(carrier_id AS VARCHAR), '') AS key_value, 'carrier_id' AS column_name FROM x_carriers WHERE carrier_id IS NULL
UNION ALL
SELECT 'carriers' AS table_name, coalesce(CAST(carrier_id AS VARCHAR), '') AS key_value, 'carrier_name' AS column_name FROM x_carriers WHERE carrier_name IS NULL
UNION ALL
SELECT 'products' AS table_name, coalesce(CAST(product_id AS VARCHAR), '') AS key_value, 'product_id' AS column_name FROM x_products WHERE product_id IS NULL
UNION ALL
SELECT 'products' AS table_name, coalesce(CAST(product_id AS VARCHAR), '') AS key_value, 'product_name' AS column_name FROM x_products WHERE product_name IS NULL
UNION ALL
SELECT 'products' AS table_name, coalesce(CAST(product_id AS VARCHAR), '') AS key_value, 'category' AS column_name FROM x_products WHERE category IS NULL
UNION ALL
SELECT 'products' AS table_name, coalesce(CAST(product_id AS VARCHAR), '') AS key_value, 'unit_price' AS column_name FROM x_products WHERE unit_price IS NULL
UNION ALL
SELECT 'customers' AS table_name, coalesce(CAST(customer_id AS VARCHAR), '') AS key_value, 'customer_id' AS column_name FROM x_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, coalesce(CAST(customer_id AS VARCHAR), '') AS key_value, 'customer_name' AS column_name FROM x_customers WHERE customer_name IS NULL
UNION ALL
SELECT 'customers' AS table_name, coalesce(CAST(customer_id AS VARCHAR), '') AS key_value, 'customer_city' AS column_name FROM x_customers WHERE customer_city IS NULL
UNION ALL
SELECT 'customers' AS table_name, coalesce(CAST(customer_id AS VARCHAR), '') AS key_value, 'customer_country' AS column_name FROM x_customers WHERE customer_country IS NULL
UNION ALL
SELECT 'orders' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_date AS VARCHAR), '') AS key_value, 'order_id' AS column_name FROM x_orders WHERE order_id IS NULL
UNION ALL
SELECT 'orders' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_date AS VARCHAR), '') AS key_value, 'customer_id' AS column_name FROM x_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'orders' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_date AS VARCHAR), '') AS key_value, 'warehouse_id' AS column_name FROM x_orders WHERE warehouse_id IS NULL
UNION ALL
SELECT 'orders' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_date AS VARCHAR), '') AS key_value, 'order_date' AS column_name FROM x_orders WHERE order_date IS NULL
UNION ALL
SELECT 'orders' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_date AS VARCHAR), '') AS key_value, 'order_status' AS column_name FROM x_orders WHERE order_status IS NULL
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, 'order_item_id' AS column_name FROM x_order_items WHERE order_item_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, 'order_id' AS column_name FROM x_order_items WHERE order_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, 'order_date' AS column_name FROM x_order_items WHERE order_date IS NULL
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, 'product_id' AS column_name FROM x_order_items WHERE product_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, 'quantity' AS column_name FROM x_order_items WHERE quantity IS NULL
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, 'unit_price' AS column_name FROM x_order_items WHERE unit_price IS NULL
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, 'line_total' AS column_name FROM x_order_items WHERE line_total IS NULL
UNION ALL
SELECT 'shipments' AS table_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, 'shipment_id' AS column_name FROM x_shipments WHERE shipment_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, 'order_id' AS column_name FROM x_shipments WHERE order_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, 'carrier_id' AS column_name FROM x_shipments WHERE carrier_id IS NULL
UNION ALL
SELECT 'shipments' AS table_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, 'service_level' AS column_name FROM x_shipments WHERE service_level IS NULL
UNION ALL
SELECT 'shipments' AS table_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, 'ship_date' AS column_name FROM x_shipments WHERE ship_date IS NULL
UNION ALL
SELECT 'shipments' AS table_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, 'expected_delivery_date' AS column_name FROM x_shipments WHERE expected_delivery_date IS NULL
UNION ALL
SELECT 'shipments' AS table_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, 'delivery_status' AS column_name FROM x_shipments WHERE delivery_status IS NULL
UNION ALL
SELECT 'shipments' AS table_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, 'shipping_cost' AS column_name FROM x_shipments WHERE shipping_cost IS NULL
