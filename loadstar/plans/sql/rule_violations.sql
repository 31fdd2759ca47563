-- Split-table rows breaking a value rule.
WITH
SQL__SPLIT_TABLES
SELECT 'products' AS table_name, 'unit_price_non_negative' AS rule_name, coalesce(CAST(product_id AS VARCHAR), '') AS key_value, CAST(unit_price AS VARCHAR) AS bad_value FROM x_products WHERE unit_price < 0
UNION ALL
SELECT 'orders' AS table_name, 'order_status_allowed' AS rule_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_date AS VARCHAR), '') AS key_value, CAST(order_status AS VARCHAR) AS bad_value FROM x_orders WHERE order_status NOT IN ('Completed', 'Processing', 'Cancelled')
UNION ALL
SELECT 'order_items' AS table_name, 'quantity_positive' AS rule_name, coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, CAST(quantity AS VARCHAR) AS bad_value FROM x_order_items WHERE quantity <= 0
UNION ALL
SELECT 'shipments' AS table_name, 'service_level_allowed' AS rule_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, CAST(service_level AS VARCHAR) AS bad_value FROM x_shipments WHERE service_level NOT IN ('Standard', 'Express', 'Overnight', 'Freight')
UNION ALL
SELECT 'shipments' AS table_name, 'delivery_status_allowed' AS rule_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, CAST(delivery_status AS VARCHAR) AS bad_value FROM x_shipments WHERE delivery_status NOT IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled')
UNION ALL
SELECT 'shipments' AS table_name, 'shipping_cost_non_negative' AS rule_name, coalesce(CAST(shipment_id AS VARCHAR), '') || '|' || coalesce(CAST(ship_date AS VARCHAR), '') AS key_value, CAST(shipping_cost AS VARCHAR) AS bad_value FROM x_shipments WHERE shipping_cost < 0
