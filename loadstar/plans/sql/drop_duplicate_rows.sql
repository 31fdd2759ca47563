-- Exact copies removed: the row with the smallest source_row of each group of equal rows.
WITH t AS (
SQL_READ_EXPORT_TYPED
)
SELECT min(source_row) AS source_row, order_item_id, order_id, order_date, order_status, customer_id, customer_name, email, customer_city, customer_region, customer_country, warehouse_id, warehouse_name, warehouse_city, warehouse_region, product_id, product_name, category, unit_price, quantity, line_total, shipment_id, carrier_id, carrier_name, service_level, ship_date, expected_delivery_date, actual_delivery_date, delivery_status, shipping_cost
FROM t GROUP BY order_item_id, order_id, order_date, order_status, customer_id, customer_name, email, customer_city, customer_region, customer_country, warehouse_id, warehouse_name, warehouse_city, warehouse_region, product_id, product_name, category, unit_price, quantity, line_total, shipment_id, carrier_id, carrier_name, service_level, ship_date, expected_delivery_date, actual_delivery_date, delivery_status, shipping_cost
