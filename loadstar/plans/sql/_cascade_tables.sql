j_warehouses AS (SELECT ch.*, list_sort(list_distinct(list_filter([CASE WHEN warehouse_id IS NULL THEN 'not_null:warehouse_id' END, CASE WHEN warehouse_name IS NULL THEN 'not_null:warehouse_name' END, CASE WHEN warehouse_city IS NULL THEN 'not_null:warehouse_city' END, CASE WHEN warehouse_region IS NULL THEN 'not_null:warehouse_region' END, CASE WHEN length(warehouse_name) > 150 THEN 'too_long:warehouse_name' END, CASE WHEN length(warehouse_city) > 150 THEN 'too_long:warehouse_city' END, CASE WHEN length(warehouse_region) > 150 THEN 'too_long:warehouse_region' END], lambda r: r IS NOT NULL))) AS reasons FROM x_warehouses ch),
a_warehouses AS (SELECT * FROM j_warehouses WHERE len(reasons) = 0),
j_carriers AS (SELECT ch.*, list_sort(list_distinct(list_filter([CASE WHEN carrier_id IS NULL THEN 'not_null:carrier_id' END, CASE WHEN carrier_name IS NULL THEN 'not_null:carrier_name' END, CASE WHEN length(carrier_name) > 150 THEN 'too_long:carrier_name' END, CASE WHEN carrier_name IS NOT NULL AND row_number() OVER (PARTITION BY carrier_name ORDER BY carrier_id) > 1 THEN 'unique:carrier_name' END], lambda r: r IS NOT NULL))) AS reasons FROM x_carriers ch),
a_carriers AS (SELECT * FROM j_carriers WHERE len(reasons) = 0),
j_products AS (SELECT ch.*, list_sort(list_distinct(list_filter([CASE WHEN product_id IS NULL THEN 'not_null:product_id' END, CASE WHEN product_name IS NULL THEN 'not_null:product_name' END, CASE WHEN category IS NULL THEN 'not_null:category' END, CASE WHEN unit_price IS NULL THEN 'not_null:unit_price' END, CASE WHEN unit_price < 0 THEN 'unit_price_non_negative' END, CASE WHEN length(product_name) > 255 THEN 'too_long:product_name' END, CASE WHEN length(category) > 100 THEN 'too_long:category' END], lambda r: r IS NOT NULL))) AS reasons FROM x_products ch),
a_products AS (SELECT * FROM j_products WHERE len(reasons) = 0),
j_customers AS (SELECT ch.*, list_sort(list_distinct(list_filter([CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END, CASE WHEN customer_name IS NULL THEN 'not_null:customer_name' END, CASE WHEN customer_city IS NULL THEN 'not_null:customer_city' END, CASE WHEN customer_country IS NULL THEN 'not_null:customer_country' END, CASE WHEN length(customer_name) > 150 THEN 'too_long:customer_name' END, CASE WHEN length(email) > 255 THEN 'too_long:email' END, CASE WHEN length(customer_city) > 100 THEN 'too_long:customer_city' END, CASE WHEN length(customer_region) > 50 THEN 'too_long:customer_region' END, CASE WHEN length(customer_country) > 50 THEN 'too_long:customer_country' END], lambda r: r IS NOT NULL))) AS reasons FROM x_customers ch),
a_customers AS (SELECT * FROM j_customers WHERE len(reasons) = 0),
j_orders AS (SELECT ch.*, list_sort(list_distinct(list_filter([CASE WHEN order_id IS NULL THEN 'not_null:order_id' END, CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END, CASE WHEN warehouse_id IS NULL THEN 'not_null:warehouse_id' END, CASE WHEN order_date IS NULL THEN 'not_null:order_date' END, CASE WHEN order_status IS NULL THEN 'not_null:order_status' END, CASE WHEN order_status NOT IN ('Completed', 'Processing', 'Cancelled') THEN 'order_status_allowed' END, CASE WHEN length(order_status) > 20 THEN 'too_long:order_status' END, CASE WHEN ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_customers p WHERE p.customer_id = ch.customer_id) THEN 'fk:customer_id' END, CASE WHEN ch.warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_warehouses p WHERE p.warehouse_id = ch.warehouse_id) THEN 'fk:warehouse_id' END], lambda r: r IS NOT NULL))) AS reasons FROM x_orders ch),
a_orders AS (SELECT * FROM j_orders WHERE len(reasons) = 0),
j_order_items AS (SELECT ch.*, list_sort(list_distinct(list_filter([CASE WHEN order_item_id IS NULL THEN 'not_null:order_item_id' END, CASE WHEN order_id IS NULL THEN 'not_null:order_id' END, CASE WHEN order_date IS NULL THEN 'not_null:order_date' END, CASE WHEN product_id IS NULL THEN 'not_null:product_id' END, CASE WHEN quantity IS NULL THEN 'not_null:quantity' END, CASE WHEN unit_price IS NULL THEN 'not_null:unit_price' END, CASE WHEN line_total IS NULL THEN 'not_null:line_total' END, CASE WHEN quantity <= 0 THEN 'quantity_positive' END, CASE WHEN ch.order_id IS NOT NULL AND ch.order_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_orders p WHERE p.order_id = ch.order_id AND p.order_date = ch.order_date) THEN 'fk:order_id,order_date' END, CASE WHEN ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_products p WHERE p.product_id = ch.product_id) THEN 'fk:product_id' END], lambda r: r IS NOT NULL))) AS reasons FROM x_order_items ch),
a_order_items AS (SELECT * FROM j_order_items WHERE len(reasons) = 0),
j_shipments AS (SELECT ch.*, list_sort(list_distinct(list_filter([CASE WHEN shipment_id IS NULL THEN 'not_null:shipment_id' END, CASE WHEN order_id IS NULL THEN 'not_null:order_id' END, CASE WHEN carrier_id IS NULL THEN 'not_null:carrier_id' END, CASE WHEN service_level IS NULL THEN 'not_null:service_level' END, CASE WHEN ship_date IS NULL THEN 'not_null:ship_date' END, CASE WHEN expected_delivery_date IS NULL THEN 'not_null:expected_delivery_date' END, CASE WHEN delivery_status IS NULL THEN 'not_null:delivery_status' END, CASE WHEN shipping_cost IS NULL THEN 'not_null:shipping_cost' END, CASE WHEN service_level NOT IN ('Standard', 'Express', 'Overnight', 'Freight') THEN 'service_level_allowed' END, CASE WHEN delivery_status NOT IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled') THEN 'delivery_status_allowed' END, CASE WHEN shipping_cost < 0 THEN 'shipping_cost_non_negative' END, CASE WHEN length(service_level) > 20 THEN 'too_long:service_level' END, CASE WHEN length(delivery_status) > 20 THEN 'too_long:delivery_status' END, CASE WHEN ch.carrier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a_carriers p WHERE p.carrier_id = ch.carrier_id) THEN 'fk:carrier_id' END], lambda r: r IS NOT NULL))) AS reasons FROM x_shipments ch),
a_shipments AS (SELECT * FROM j_shipments WHERE len(reasons) = 0)
