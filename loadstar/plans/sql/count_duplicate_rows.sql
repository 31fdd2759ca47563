-- Rows equal to an earlier row in all 29 export columns.
WITH t AS (
SQL_READ_EXPORT_TYPED
)
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM t GROUP BY order_item_id, order_id, order_date, order_status, customer_id, customer_name, email, customer_city, customer_region, customer_country, warehouse_id, warehouse_name, warehouse_city, warehouse_region, product_id, product_name, category, unit_price, quantity, line_total, shipment_id, carrier_id, carrier_name, service_level, ship_date, expected_delivery_date, actual_delivery_date, delivery_status, shipping_cost)
