-- Per table: rows split from the export, rows accepted by the cascading checks, rows rejected.
WITH
SQL__SPLIT_TABLES
,
SQL__CASCADE_TABLES
SELECT 'warehouses' AS table_name, CAST(count(*) AS BIGINT) AS extracted_rows, CAST(count(*) FILTER (WHERE len(reasons) = 0) AS BIGINT) AS loaded_rows, CAST(count(*) FILTER (WHERE len(reasons) > 0) AS BIGINT) AS rejected_rows FROM j_warehouses
UNION ALL SELECT 'carriers', count(*), count(*) FILTER (WHERE len(reasons) = 0), count(*) FILTER (WHERE len(reasons) > 0) FROM j_carriers
UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE len(reasons) = 0), count(*) FILTER (WHERE len(reasons) > 0) FROM j_products
UNION ALL SELECT 'customers', count(*), count(*) FILTER (WHERE len(reasons) = 0), count(*) FILTER (WHERE len(reasons) > 0) FROM j_customers
UNION ALL SELECT 'orders', count(*), count(*) FILTER (WHERE len(reasons) = 0), count(*) FILTER (WHERE len(reasons) > 0) FROM j_orders
UNION ALL SELECT 'order_items', count(*), count(*) FILTER (WHERE len(reasons) = 0), count(*) FILTER (WHERE len(reasons) > 0) FROM j_order_items
UNION ALL SELECT 'shipments', count(*), count(*) FILTER (WHERE len(reasons) = 0), count(*) FILTER (WHERE len(reasons) > 0) FROM j_shipments
