-- Every export row: copy, repeat, rejected or loaded order line, and the row that stands for it.
WITH t AS (
SQL_READ_EXPORT_TYPED
),
q AS (
SQL_CASCADE_QUARANTINE
),
f AS (SELECT source_row, coalesce(CAST(order_item_id AS VARCHAR), '') AS line,
   min(source_row) OVER (PARTITION BY order_item_id) AS first_line,
   min(source_row) OVER (PARTITION BY order_item_id, order_id, order_date, order_status, customer_id, customer_name, email, customer_city, customer_region, customer_country, warehouse_id, warehouse_name, warehouse_city, warehouse_region, product_id, product_name, category, unit_price, quantity, line_total, shipment_id, carrier_id, carrier_name, service_level, ship_date, expected_delivery_date, actual_delivery_date, delivery_status, shipping_cost) AS first_copy FROM t)
SELECT source_row,
       CASE WHEN first_copy < source_row THEN 'copy' WHEN first_line < source_row THEN 'repeat'
            WHEN q.reasons IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS outcome,
       CASE WHEN first_copy < source_row THEN first_copy ELSE first_line END AS kept_source_row,
       CASE WHEN first_copy < source_row OR first_line < source_row OR q.reasons IS NULL THEN CAST([] AS VARCHAR[])
            ELSE q.reasons END AS reasons
FROM f LEFT JOIN q ON q.table_name = 'order_items' AND q.key_value = f.line
