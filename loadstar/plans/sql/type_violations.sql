-- Export cells that do not fit their declared type.
SELECT * FROM (
SELECT source_row, 'order_item_id' AS column_name, CASE WHEN order_item_id IS NOT NULL AND order_item_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(order_item_id, '-?[0-9]+') THEN 'unparsable' WHEN order_item_id IS NOT NULL AND order_item_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(order_item_id AS BIGINT) IS NULL THEN 'out_of_range' END AS problem, order_item_id AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'order_id' AS column_name, CASE WHEN order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(order_id, '-?[0-9]+') THEN 'unparsable' WHEN order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(order_id AS BIGINT) IS NULL THEN 'out_of_range' END AS problem, order_id AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'order_date' AS column_name, CASE WHEN order_date IS NOT NULL AND order_date NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'unparsable' WHEN order_date IS NOT NULL AND order_date NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(order_date AS DATE) IS NULL THEN 'unparsable' END AS problem, order_date AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'order_status' AS column_name, CASE WHEN order_status IS NOT NULL AND order_status NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(order_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 20 THEN 'too_long' END AS problem, order_status AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'customer_id' AS column_name, CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(customer_id, '-?[0-9]+') THEN 'unparsable' WHEN customer_id IS NOT NULL AND customer_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(customer_id AS BIGINT) IS NULL THEN 'out_of_range' END AS problem, customer_id AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'customer_name' AS column_name, CASE WHEN customer_name IS NOT NULL AND customer_name NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(customer_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 150 THEN 'too_long' END AS problem, customer_name AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'email' AS column_name, CASE WHEN email IS NOT NULL AND email NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(email, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 255 THEN 'too_long' END AS problem, email AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'customer_city' AS column_name, CASE WHEN customer_city IS NOT NULL AND customer_city NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(customer_city, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 100 THEN 'too_long' END AS problem, customer_city AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'customer_region' AS column_name, CASE WHEN customer_region IS NOT NULL AND customer_region NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(customer_region, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 50 THEN 'too_long' END AS problem, customer_region AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'customer_country' AS column_name, CASE WHEN customer_country IS NOT NULL AND customer_country NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(customer_country, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 50 THEN 'too_long' END AS problem, customer_country AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'warehouse_id' AS column_name, CASE WHEN warehouse_id IS NOT NULL AND warehouse_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(warehouse_id, '-?[0-9]+') THEN 'unparsable' WHEN warehouse_id IS NOT NULL AND warehouse_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(warehouse_id AS BIGINT) IS NULL THEN 'out_of_range' END AS problem, warehouse_id AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'warehouse_name' AS column_name, CASE WHEN warehouse_name IS NOT NULL AND warehouse_name NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(warehouse_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 150 THEN 'too_long' END AS problem, warehouse_name AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'warehouse_city' AS column_name, CASE WHEN warehouse_city IS NOT NULL AND warehouse_city NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(warehouse_city, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 150 THEN 'too_long' END AS problem, warehouse_city AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'warehouse_region' AS column_name, CASE WHEN warehouse_region IS NOT NULL AND warehouse_region NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(warehouse_region, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 150 THEN 'too_long' END AS problem, warehouse_region AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'product_id' AS column_name, CASE WHEN product_id IS NOT NULL AND product_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(product_id, '-?[0-9]+') THEN 'unparsable' WHEN product_id IS NOT NULL AND product_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(product_id AS BIGINT) IS NULL THEN 'out_of_range' END AS problem, product_id AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'product_name' AS column_name, CASE WHEN product_name IS NOT NULL AND product_name NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(product_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 255 THEN 'too_long' END AS problem, product_name AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'category' AS column_name, CASE WHEN category IS NOT NULL AND category NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(category, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 100 THEN 'too_long' END AS problem, category AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'unit_price' AS column_name, CASE WHEN unit_price IS NOT NULL AND unit_price NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?') THEN 'unparsable' WHEN unit_price IS NOT NULL AND unit_price NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(unit_price AS DECIMAL(10,2)) IS NULL THEN 'out_of_range' END AS problem, unit_price AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'quantity' AS column_name, CASE WHEN quantity IS NOT NULL AND quantity NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') THEN 'unparsable' WHEN quantity IS NOT NULL AND quantity NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(TRY_CAST(quantity AS DECIMAL(38,0)) AS INTEGER) IS NULL THEN 'out_of_range' END AS problem, quantity AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'line_total' AS column_name, CASE WHEN line_total IS NOT NULL AND line_total NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(line_total, '-?[0-9]+(\.[0-9]+)?') THEN 'unparsable' WHEN line_total IS NOT NULL AND line_total NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(line_total AS DECIMAL(12,2)) IS NULL THEN 'out_of_range' END AS problem, line_total AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'shipment_id' AS column_name, CASE WHEN shipment_id IS NOT NULL AND shipment_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(shipment_id, '-?[0-9]+') THEN 'unparsable' WHEN shipment_id IS NOT NULL AND shipment_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(shipment_id AS BIGINT) IS NULL THEN 'out_of_range' END AS problem, shipment_id AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'carrier_id' AS column_name, CASE WHEN carrier_id IS NOT NULL AND carrier_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(carrier_id, '-?[0-9]+') THEN 'unparsable' WHEN carrier_id IS NOT NULL AND carrier_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(carrier_id AS BIGINT) IS NULL THEN 'out_of_range' END AS problem, carrier_id AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'carrier_name' AS column_name, CASE WHEN carrier_name IS NOT NULL AND carrier_name NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(carrier_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 150 THEN 'too_long' END AS problem, carrier_name AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'service_level' AS column_name, CASE WHEN service_level IS NOT NULL AND service_level NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(service_level, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 20 THEN 'too_long' END AS problem, service_level AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'ship_date' AS column_name, CASE WHEN ship_date IS NOT NULL AND ship_date NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'unparsable' WHEN ship_date IS NOT NULL AND ship_date NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(ship_date AS DATE) IS NULL THEN 'unparsable' END AS problem, ship_date AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'expected_delivery_date' AS column_name, CASE WHEN expected_delivery_date IS NOT NULL AND expected_delivery_date NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'unparsable' WHEN expected_delivery_date IS NOT NULL AND expected_delivery_date NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(expected_delivery_date AS DATE) IS NULL THEN 'unparsable' END AS problem, expected_delivery_date AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'actual_delivery_date' AS column_name, CASE WHEN actual_delivery_date IS NOT NULL AND actual_delivery_date NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(actual_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'unparsable' WHEN actual_delivery_date IS NOT NULL AND actual_delivery_date NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(actual_delivery_date AS DATE) IS NULL THEN 'unparsable' END AS problem, actual_delivery_date AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'delivery_status' AS column_name, CASE WHEN delivery_status IS NOT NULL AND delivery_status NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND length(trim(delivery_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) > 20 THEN 'too_long' END AS problem, delivery_status AS raw_value FROM export_lines
UNION ALL
SELECT source_row, 'shipping_cost' AS column_name, CASE WHEN shipping_cost IS NOT NULL AND shipping_cost NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND NOT regexp_full_match(shipping_cost, '-?[0-9]+(\.[0-9]+)?') THEN 'unparsable' WHEN shipping_cost IS NOT NULL AND shipping_cost NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') AND TRY_CAST(shipping_cost AS DECIMAL(10,2)) IS NULL THEN 'out_of_range' END AS problem, shipping_cost AS raw_value FROM export_lines
) WHERE problem IS NOT NULL
