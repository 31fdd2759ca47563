-- Rows of each table split from the export.
WITH
SQL__SPLIT_TABLES
SELECT 'warehouses' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM x_warehouses
UNION ALL
SELECT 'carriers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM x_carriers
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM x_products
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM x_customers
UNION ALL
SELECT 'orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM x_orders
UNION ALL
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM x_order_items
UNION ALL
SELECT 'shipments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM x_shipments
