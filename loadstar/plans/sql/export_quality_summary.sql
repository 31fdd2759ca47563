-- The cleaning's read-by-eye checks in one row.
WITH t AS (
SQL_READ_EXPORT_TYPED
), c AS (
SQL_CLEAN_EXPORT
), a AS (SELECT count(*) AS n, sum(CAST(order_item_id IS NULL AS BIGINT) + CAST(order_id IS NULL AS BIGINT) + CAST(order_date IS NULL AS BIGINT) + CAST(order_status IS NULL AS BIGINT) + CAST(customer_id IS NULL AS BIGINT) + CAST(customer_name IS NULL AS BIGINT) + CAST(email IS NULL AS BIGINT) + CAST(customer_city IS NULL AS BIGINT) + CAST(customer_region IS NULL AS BIGINT) + CAST(customer_country IS NULL AS BIGINT) + CAST(warehouse_id IS NULL AS BIGINT) + CAST(warehouse_name IS NULL AS BIGINT) + CAST(warehouse_city IS NULL AS BIGINT) + CAST(warehouse_region IS NULL AS BIGINT) + CAST(product_id IS NULL AS BIGINT) + CAST(product_name IS NULL AS BIGINT) + CAST(category IS NULL AS BIGINT) + CAST(unit_price IS NULL AS BIGINT) + CAST(quantity IS NULL AS BIGINT) + CAST(line_total IS NULL AS BIGINT) + CAST(shipment_id IS NULL AS BIGINT) + CAST(carrier_id IS NULL AS BIGINT) + CAST(carrier_name IS NULL AS BIGINT) + CAST(service_level IS NULL AS BIGINT) + CAST(ship_date IS NULL AS BIGINT) + CAST(expected_delivery_date IS NULL AS BIGINT) + CAST(actual_delivery_date IS NULL AS BIGINT) + CAST(delivery_status IS NULL AS BIGINT) + CAST(shipping_cost IS NULL AS BIGINT)) AS m, count(DISTINCT customer_city) AS cb FROM t),
b AS (SELECT count(*) AS k, count(*) FILTER (WHERE email IS NULL) AS e, count(DISTINCT customer_city) AS ca FROM c)
SELECT CAST(n AS BIGINT) AS rows, CAST(29 AS INTEGER) AS column_count, CAST(n - k AS BIGINT) AS duplicate_rows,
       CAST(k AS BIGINT) AS rows_after_dedup,
       CAST(((20000 * m + n) // (2 * NULLIF(n, 0))) * 0.01 AS DECIMAL(20,2)) AS missing_pct,
       CAST(e AS BIGINT) AS missing_emails_after_fill, CAST(cb AS BIGINT) AS cities_before, CAST(ca AS BIGINT) AS cities_after
FROM a, b
