-- Missing values per export column of the typed export.
WITH t AS (
SQL_READ_EXPORT_TYPED
)
SELECT 'order_item_id' AS column_name, CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'order_status' AS column_name, CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'customer_name' AS column_name, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'customer_city' AS column_name, CAST(count(*) FILTER (WHERE customer_city IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'customer_region' AS column_name, CAST(count(*) FILTER (WHERE customer_region IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'customer_country' AS column_name, CAST(count(*) FILTER (WHERE customer_country IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'warehouse_id' AS column_name, CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'warehouse_name' AS column_name, CAST(count(*) FILTER (WHERE warehouse_name IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'warehouse_city' AS column_name, CAST(count(*) FILTER (WHERE warehouse_city IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'warehouse_region' AS column_name, CAST(count(*) FILTER (WHERE warehouse_region IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'line_total' AS column_name, CAST(count(*) FILTER (WHERE line_total IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'shipment_id' AS column_name, CAST(count(*) FILTER (WHERE shipment_id IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'carrier_id' AS column_name, CAST(count(*) FILTER (WHERE carrier_id IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'carrier_name' AS column_name, CAST(count(*) FILTER (WHERE carrier_name IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'service_level' AS column_name, CAST(count(*) FILTER (WHERE service_level IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'ship_date' AS column_name, CAST(count(*) FILTER (WHERE ship_date IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'expected_delivery_date' AS column_name, CAST(count(*) FILTER (WHERE expected_delivery_date IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'actual_delivery_date' AS column_name, CAST(count(*) FILTER (WHERE actual_delivery_date IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'delivery_status' AS column_name, CAST(count(*) FILTER (WHERE delivery_status IS NULL) AS BIGINT) AS null_count FROM t
UNION ALL
SELECT 'shipping_cost' AS column_name, CAST(count(*) FILTER (WHERE shipping_cost IS NULL) AS BIGINT) AS null_count FROM t
