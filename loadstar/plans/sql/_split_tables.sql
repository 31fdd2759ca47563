c AS (
SQL_CLEAN_EXPORT
),
x_warehouses AS (SELECT warehouse_id, warehouse_name, warehouse_city, warehouse_region FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY source_row) AS rn FROM c) WHERE rn = 1),
x_carriers AS (SELECT carrier_id, carrier_name FROM (SELECT *, row_number() OVER (PARTITION BY carrier_id ORDER BY source_row) AS rn FROM c) WHERE rn = 1),
x_products AS (SELECT product_id, product_name, category, unit_price FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_row) AS rn FROM c) WHERE rn = 1),
x_customers AS (SELECT customer_id, customer_name, email, customer_city, customer_region, customer_country FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_row) AS rn FROM c) WHERE rn = 1),
x_orders AS (SELECT order_id, customer_id, warehouse_id, order_date, order_status FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_row) AS rn FROM c) WHERE rn = 1),
x_order_items AS (SELECT order_item_id, order_id, order_date, product_id, quantity, unit_price, line_total FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY source_row) AS rn FROM c) WHERE rn = 1),
x_shipments AS (SELECT shipment_id, order_id, carrier_id, service_level, ship_date, expected_delivery_date, actual_delivery_date, delivery_status, shipping_cost FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY source_row) AS rn FROM c) WHERE rn = 1)
