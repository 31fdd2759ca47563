-- Every declared rule of the logistics tables with its number of violating rows.
WITH nn AS (
SQL_NOT_NULL_VIOLATIONS
), dk AS (
SQL_DUPLICATE_KEY_VIOLATIONS
), rv AS (
SQL_RULE_VIOLATIONS
), fk AS (
SQL_ORPHAN_ROWS
), found AS (
  SELECT table_name, 'not_null:' || column_name AS rule_name, count(*) AS n FROM nn GROUP BY 1, 2
  UNION ALL SELECT table_name, 'unique:' || key_name, sum(occurrences) FROM dk GROUP BY 1, 2
  UNION ALL SELECT table_name, rule_name, count(*) FROM rv GROUP BY 1, 2
  UNION ALL SELECT table_name, 'fk:' || fk_name, count(*) FROM fk GROUP BY 1, 2
)
SELECT r.table_name, r.rule_name, r.rule_kind, CAST(coalesce(f.n, 0) AS BIGINT) AS violations
FROM (VALUES
  ('warehouses', 'not_null:warehouse_id', 'not_null'), ('warehouses', 'not_null:warehouse_name', 'not_null'),
  ('warehouses', 'not_null:warehouse_city', 'not_null'), ('warehouses', 'not_null:warehouse_region', 'not_null'),
  ('carriers', 'not_null:carrier_id', 'not_null'), ('carriers', 'not_null:carrier_name', 'not_null'),
  ('products', 'not_null:product_id', 'not_null'), ('products', 'not_null:product_name', 'not_null'),
  ('products', 'not_null:category', 'not_null'), ('products', 'not_null:unit_price', 'not_null'),
  ('customers', 'not_null:customer_id', 'not_null'), ('customers', 'not_null:customer_name', 'not_null'),
  ('customers', 'not_null:customer_city', 'not_null'), ('customers', 'not_null:customer_country', 'not_null'),
  ('orders', 'not_null:order_id', 'not_null'), ('orders', 'not_null:customer_id', 'not_null'),
  ('orders', 'not_null:warehouse_id', 'not_null'), ('orders', 'not_null:order_date', 'not_null'),
  ('orders', 'not_null:order_status', 'not_null'),
  ('order_items', 'not_null:order_item_id', 'not_null'), ('order_items', 'not_null:order_id', 'not_null'),
  ('order_items', 'not_null:order_date', 'not_null'), ('order_items', 'not_null:product_id', 'not_null'),
  ('order_items', 'not_null:quantity', 'not_null'), ('order_items', 'not_null:unit_price', 'not_null'),
  ('order_items', 'not_null:line_total', 'not_null'),
  ('shipments', 'not_null:shipment_id', 'not_null'), ('shipments', 'not_null:order_id', 'not_null'),
  ('shipments', 'not_null:carrier_id', 'not_null'), ('shipments', 'not_null:service_level', 'not_null'),
  ('shipments', 'not_null:ship_date', 'not_null'), ('shipments', 'not_null:expected_delivery_date', 'not_null'),
  ('shipments', 'not_null:delivery_status', 'not_null'), ('shipments', 'not_null:shipping_cost', 'not_null'),
  ('warehouses', 'unique:warehouse_id', 'unique'), ('carriers', 'unique:carrier_id', 'unique'),
  ('carriers', 'unique:carrier_name', 'unique'), ('products', 'unique:product_id', 'unique'),
  ('customers', 'unique:customer_id', 'unique'), ('orders', 'unique:order_id,order_date', 'unique'),
  ('order_items', 'unique:order_item_id', 'unique'), ('shipments', 'unique:shipment_id,ship_date', 'unique'),
  ('products', 'unit_price_non_negative', 'check'), ('orders', 'order_status_allowed', 'check'),
  ('order_items', 'quantity_positive', 'check'), ('shipments', 'service_level_allowed', 'check'),
  ('shipments', 'delivery_status_allowed', 'check'), ('shipments', 'shipping_cost_non_negative', 'check'),
  ('orders', 'fk:customer_id', 'foreign_key'), ('orders', 'fk:warehouse_id', 'foreign_key'),
  ('order_items', 'fk:order_id,order_date', 'foreign_key'), ('order_items', 'fk:product_id', 'foreign_key'),
  ('shipments', 'fk:carrier_id', 'foreign_key'), ('shipments', 'fk:order_id', 'foreign_key')
) AS r(table_name, rule_name, rule_kind)
LEFT JOIN found f ON f.table_name = r.table_name AND f.rule_name = r.rule_name
