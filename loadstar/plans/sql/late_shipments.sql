-- Shipments that arrived after their expected date.
WITH
SQL__SPLIT_TABLES
SELECT shipment_id, order_id, carrier_id, delivery_status,
       CAST(actual_delivery_date - expected_delivery_date AS INTEGER) AS days_late
FROM x_shipments WHERE actual_delivery_date > expected_delivery_date
