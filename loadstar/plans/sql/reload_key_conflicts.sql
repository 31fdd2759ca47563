-- Rows of the later export whose full primary key is already stored, and whether they are identical.
WITH
SQL__SPLIT_TABLES
,
SQL__SPLIT_TABLES {export_lines=export_updates, x_=y_, c=cu}
SELECT 'warehouses' AS table_name, CAST(b.warehouse_id AS VARCHAR) AS key_value,
       (b.warehouse_name IS NOT DISTINCT FROM a.warehouse_name AND b.warehouse_city IS NOT DISTINCT FROM a.warehouse_city
        AND b.warehouse_region IS NOT DISTINCT FROM a.warehouse_region) AS same_values
FROM y_warehouses b JOIN x_warehouses a ON a.warehouse_id = b.warehouse_id
UNION ALL
SELECT 'carriers', CAST(b.carrier_id AS VARCHAR), b.carrier_name IS NOT DISTINCT FROM a.carrier_name
FROM y_carriers b JOIN x_carriers a ON a.carrier_id = b.carrier_id
UNION ALL
SELECT 'products', CAST(b.product_id AS VARCHAR),
       (b.product_name IS NOT DISTINCT FROM a.product_name AND b.category IS NOT DISTINCT FROM a.category
        AND b.unit_price IS NOT DISTINCT FROM a.unit_price)
FROM y_products b JOIN x_products a ON a.product_id = b.product_id
UNION ALL
SELECT 'customers', CAST(b.customer_id AS VARCHAR),
       (b.customer_name IS NOT DISTINCT FROM a.customer_name AND b.email IS NOT DISTINCT FROM a.email
        AND b.customer_city IS NOT DISTINCT FROM a.customer_city AND b.customer_region IS NOT DISTINCT FROM a.customer_region
        AND b.customer_country IS NOT DISTINCT FROM a.customer_country)
FROM y_customers b JOIN x_customers a ON a.customer_id = b.customer_id
UNION ALL
SELECT 'orders', CAST(b.order_id AS VARCHAR) || '|' || CAST(b.order_date AS VARCHAR),
       (b.customer_id IS NOT DISTINCT FROM a.customer_id AND b.warehouse_id IS NOT DISTINCT FROM a.warehouse_id
        AND b.order_status IS NOT DISTINCT FROM a.order_status)
FROM y_orders b JOIN x_orders a ON a.order_id = b.order_id AND a.order_date = b.order_date
UNION ALL
SELECT 'order_items', CAST(b.order_item_id AS VARCHAR),
       (b.order_id IS NOT DISTINCT FROM a.order_id AND b.order_date IS NOT DISTINCT FROM a.order_date
        AND b.product_id IS NOT DISTINCT FROM a.product_id AND b.quantity IS NOT DISTINCT FROM a.quantity
        AND b.unit_price IS NOT DISTINCT FROM a.unit_price AND b.line_total IS NOT DISTINCT FROM a.line_total)
FROM y_order_items b JOIN x_order_items a ON a.order_item_id = b.order_item_id
UNION ALL
SELECT 'shipments', CAST(b.shipment_id AS VARCHAR) || '|' || CAST(b.ship_date AS VARCHAR),
       (b.order_id IS NOT DISTINCT FROM a.order_id AND b.carrier_id IS NOT DISTINCT FROM a.carrier_id
        AND b.service_level IS NOT DISTINCT FROM a.service_level
        AND b.expected_delivery_date IS NOT DISTINCT FROM a.expected_delivery_date
        AND b.actual_delivery_date IS NOT DISTINCT FROM a.actual_delivery_date
        AND b.delivery_status IS NOT DISTINCT FROM a.delivery_status AND b.shipping_cost IS NOT DISTINCT FROM a.shipping_cost)
FROM y_shipments b JOIN x_shipments a ON a.shipment_id = b.shipment_id AND a.ship_date = b.ship_date
