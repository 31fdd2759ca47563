-- Keys whose cleaned lines disagree on a column, per split table and column.
WITH c AS (
SQL_CLEAN_EXPORT
),
k_warehouses AS (SELECT warehouse_id, count(DISTINCT {'v': warehouse_name}) AS warehouse_name, count(DISTINCT {'v': warehouse_city}) AS warehouse_city, count(DISTINCT {'v': warehouse_region}) AS warehouse_region FROM c GROUP BY warehouse_id),
k_carriers AS (SELECT carrier_id, count(DISTINCT {'v': carrier_name}) AS carrier_name FROM c GROUP BY carrier_id),
k_products AS (SELECT product_id, count(DISTINCT {'v': product_name}) AS product_name, count(DISTINCT {'v': category}) AS category, count(DISTINCT {'v': unit_price}) AS unit_price FROM c GROUP BY product_id),
k_customers AS (SELECT customer_id, count(DISTINCT {'v': customer_name}) AS customer_name, count(DISTINCT {'v': email}) AS email, count(DISTINCT {'v': customer_city}) AS customer_city, count(DISTINCT {'v': customer_region}) AS customer_region, count(DISTINCT {'v': customer_country}) AS customer_country FROM c GROUP BY customer_id),
k_orders AS (SELECT order_id, count(DISTINCT {'v': customer_id}) AS customer_id, count(DISTINCT {'v': warehouse_id}) AS warehouse_id, count(DISTINCT {'v': order_date}) AS order_date, count(DISTINCT {'v': order_status}) AS order_status FROM c GROUP BY order_id),
k_order_items AS (SELECT order_item_id, count(DISTINCT {'v': order_id}) AS order_id, count(DISTINCT {'v': order_date}) AS order_date, count(DISTINCT {'v': product_id}) AS product_id, count(DISTINCT {'v': quantity}) AS quantity, count(DISTINCT {'v': unit_price}) AS unit_price, count(DISTINCT {'v': line_total}) AS line_total FROM c GROUP BY order_item_id),
k_shipments AS (SELECT shipment_id, count(DISTINCT {'v': order_id}) AS order_id, count(DISTINCT {'v': carrier_id}) AS carrier_id, count(DISTINCT {'v': service_level}) AS service_level, count(DISTINCT {'v': ship_date}) AS ship_date, count(DISTINCT {'v': expected_delivery_date}) AS expected_delivery_date, count(DISTINCT {'v': actual_delivery_date}) AS actual_delivery_date, count(DISTINCT {'v': delivery_status}) AS delivery_status, count(DISTINCT {'v': shipping_cost}) AS shipping_cost FROM c GROUP BY shipment_id)
SELECT 'warehouses' AS table_name, 'warehouse_name' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE warehouse_name > 1) AS BIGINT) AS keys_with_conflicts FROM k_warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'warehouse_city' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE warehouse_city > 1) AS BIGINT) AS keys_with_conflicts FROM k_warehouses
UNION ALL
SELECT 'warehouses' AS table_name, 'warehouse_region' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE warehouse_region > 1) AS BIGINT) AS keys_with_conflicts FROM k_warehouses
UNION ALL
SELECT 'carriers' AS table_name, 'carrier_name' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE carrier_name > 1) AS BIGINT) AS keys_with_conflicts FROM k_carriers
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE product_name > 1) AS BIGINT) AS keys_with_conflicts FROM k_products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE category > 1) AS BIGINT) AS keys_with_conflicts FROM k_products
UNION ALL
SELECT 'products' AS table_name, 'unit_price' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE unit_price > 1) AS BIGINT) AS keys_with_conflicts FROM k_products
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE customer_name > 1) AS BIGINT) AS keys_with_conflicts FROM k_customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE email > 1) AS BIGINT) AS keys_with_conflicts FROM k_customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE customer_city > 1) AS BIGINT) AS keys_with_conflicts FROM k_customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_region' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE customer_region > 1) AS BIGINT) AS keys_with_conflicts FROM k_customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_country' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE customer_country > 1) AS BIGINT) AS keys_with_conflicts FROM k_customers
UNION ALL
SELECT 'orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE customer_id > 1) AS BIGINT) AS keys_with_conflicts FROM k_orders
UNION ALL
SELECT 'orders' AS table_name, 'warehouse_id' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE warehouse_id > 1) AS BIGINT) AS keys_with_conflicts FROM k_orders
UNION ALL
SELECT 'orders' AS table_name, 'order_date' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE order_date > 1) AS BIGINT) AS keys_with_conflicts FROM k_orders
UNION ALL
SELECT 'orders' AS table_name, 'order_status' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE order_status > 1) AS BIGINT) AS keys_with_conflicts FROM k_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE order_id > 1) AS BIGINT) AS keys_with_conflicts FROM k_order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_date' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE order_date > 1) AS BIGINT) AS keys_with_conflicts FROM k_order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE product_id > 1) AS BIGINT) AS keys_with_conflicts FROM k_order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE quantity > 1) AS BIGINT) AS keys_with_conflicts FROM k_order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE unit_price > 1) AS BIGINT) AS keys_with_conflicts FROM k_order_items
UNION ALL
SELECT 'order_items' AS table_name, 'line_total' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE line_total > 1) AS BIGINT) AS keys_with_conflicts FROM k_order_items
UNION ALL
SELECT 'shipments' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE order_id > 1) AS BIGINT) AS keys_with_conflicts FROM k_shipments
UNION ALL
SELECT 'shipments' AS table_name, 'carrier_id' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE carrier_id > 1) AS BIGINT) AS keys_with_conflicts FROM k_shipments
UNION ALL
SELECT 'shipments' AS table_name, 'service_level' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE service_level > 1) AS BIGINT) AS keys_with_conflicts FROM k_shipments
UNION ALL
SELECT 'shipments' AS table_name, 'ship_date' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE ship_date > 1) AS BIGINT) AS keys_with_conflicts FROM k_shipments
UNION ALL
SELECT 'shipments' AS table_name, 'expected_delivery_date' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE expected_delivery_date > 1) AS BIGINT) AS keys_with_conflicts FROM k_shipments
UNION ALL
SELECT 'shipments' AS table_name, 'actual_delivery_date' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE actual_delivery_date > 1) AS BIGINT) AS keys_with_conflicts FROM k_shipments
UNION ALL
SELECT 'shipments' AS table_name, 'delivery_status' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE delivery_status > 1) AS BIGINT) AS keys_with_conflicts FROM k_shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipping_cost' AS column_name, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) FILTER (WHERE shipping_cost > 1) AS BIGINT) AS keys_with_conflicts FROM k_shipments
