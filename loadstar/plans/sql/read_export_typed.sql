-- The typed export: null tokens and unparsable cells become null; every row and its position kept.
SELECT source_row,
  CASE WHEN regexp_full_match(order_item_id, '-?[0-9]+') THEN TRY_CAST(order_item_id AS BIGINT) END AS order_item_id,
  CASE WHEN regexp_full_match(order_id, '-?[0-9]+') THEN TRY_CAST(order_id AS BIGINT) END AS order_id,
  CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
  CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE order_status END AS order_status,
  CASE WHEN regexp_full_match(customer_id, '-?[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
  CASE WHEN customer_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE customer_name END AS customer_name,
  CASE WHEN email IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE email END AS email,
  CASE WHEN customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE customer_city END AS customer_city,
  CASE WHEN customer_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE customer_region END AS customer_region,
  CASE WHEN customer_country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE customer_country END AS customer_country,
  CASE WHEN regexp_full_match(warehouse_id, '-?[0-9]+') THEN TRY_CAST(warehouse_id AS BIGINT) END AS warehouse_id,
  CASE WHEN warehouse_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE warehouse_name END AS warehouse_name,
  CASE WHEN warehouse_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE warehouse_city END AS warehouse_city,
  CASE WHEN warehouse_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE warehouse_region END AS warehouse_region,
  CASE WHEN regexp_full_match(product_id, '-?[0-9]+') THEN TRY_CAST(product_id AS BIGINT) END AS product_id,
  CASE WHEN product_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE product_name END AS product_name,
  CASE WHEN category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE category END AS category,
  CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price AS DECIMAL(10,2)) END AS unit_price,
  CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(quantity AS DECIMAL(38,0)) AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(line_total, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(line_total AS DECIMAL(12,2)) END AS line_total,
  CASE WHEN regexp_full_match(shipment_id, '-?[0-9]+') THEN TRY_CAST(shipment_id AS BIGINT) END AS shipment_id,
  CASE WHEN regexp_full_match(carrier_id, '-?[0-9]+') THEN TRY_CAST(carrier_id AS BIGINT) END AS carrier_id,
  CASE WHEN carrier_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE carrier_name END AS carrier_name,
  CASE WHEN service_level IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE service_level END AS service_level,
  CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ship_date AS DATE) END AS ship_date,
  CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(expected_delivery_date AS DATE) END AS expected_delivery_date,
  CASE WHEN regexp_full_match(actual_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(actual_delivery_date AS DATE) END AS actual_delivery_date,
  CASE WHEN delivery_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE delivery_status END AS delivery_status,
  CASE WHEN regexp_full_match(shipping_cost, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(shipping_cost AS DECIMAL(10,2)) END AS shipping_cost
FROM export_lines
