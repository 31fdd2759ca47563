-- Key values held by more than one row of a split table.
WITH
SQL__SPLIT_TABLES
SELECT 'warehouses' AS table_name, 'warehouse_id' AS key_name, coalesce(CAST(warehouse_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM x_warehouses WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id HAVING count(*) > 1
UNION ALL
SELECT 'carriers' AS table_name, 'carrier_id' AS key_name, coalesce(CAST(carrier_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM x_carriers WHERE carrier_id IS NOT NULL GROUP BY carrier_id HAVING count(*) > 1
UNION ALL
SELECT 'carriers' AS table_name, 'carrier_name' AS key_name, coalesce(CAST(carrier_name AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM x_carriers WHERE carrier_name IS NOT NULL GROUP BY carrier_name HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_name, coalesce(CAST(product_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM x_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_name, coalesce(CAST(customer_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM x_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'orders' AS table_name, 'order_id,order_date' AS key_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_date AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM x_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY order_id, order_date HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS key_name, coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM x_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_id,ship_date' AS key_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM x_shipments WHERE shipment_id IS NOT NULL AND ship_date IS NOT NULL GROUP BY shipment_id, ship_date HAVING count(*) > 1
