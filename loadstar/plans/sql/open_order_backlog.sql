-- Orders in processing after the later export, with their shipments and the overdue ones.
WITH merged_orders AS (
SQL_MERGE_ORDER_UPDATES
),
merged_shipments AS (
SQL_MERGE_SHIPMENT_UPDATES
)
SELECT o.order_id, o.customer_id, o.warehouse_id, o.order_date,
       CAST(DATE '2026-06-30' - o.order_date AS INTEGER) AS days_open,
       count(s.shipment_id IS NULL) FILTER (WHERE s.order_id IS NOT NULL) AS shipments,
       count(*) FILTER (WHERE s.order_id IS NOT NULL AND s.actual_delivery_date IS NULL
                        AND s.expected_delivery_date < DATE '2026-06-30') AS overdue_shipments
FROM merged_orders o LEFT JOIN merged_shipments s ON s.order_id = o.order_id
WHERE o.order_status = 'Processing'
GROUP BY ALL
