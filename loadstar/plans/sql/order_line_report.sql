-- One wide row per accepted order line.
WITH
SQL__SPLIT_TABLES
,
SQL__CASCADE_TABLES
SELECT i.order_item_id, i.order_id, i.order_date, o.order_status, o.customer_id, k.customer_name, k.customer_city,
       k.customer_region, o.warehouse_id, w.warehouse_name, w.warehouse_region, i.product_id, p.product_name,
       p.category, i.quantity, i.unit_price, i.line_total
FROM a_order_items i
LEFT JOIN a_orders o ON o.order_id = i.order_id AND o.order_date = i.order_date
LEFT JOIN a_customers k ON k.customer_id = o.customer_id
LEFT JOIN a_warehouses w ON w.warehouse_id = o.warehouse_id
LEFT JOIN a_products p ON p.product_id = i.product_id
