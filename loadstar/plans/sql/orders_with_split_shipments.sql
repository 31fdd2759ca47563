-- Orders whose lines ship in more than one shipment.
WITH t AS (
SQL_READ_EXPORT_TYPED
), l AS (SELECT DISTINCT order_id, order_item_id, shipment_id FROM t WHERE order_id IS NOT NULL)
SELECT order_id, CAST(count(DISTINCT shipment_id) AS BIGINT) AS shipments,
       CAST(count(DISTINCT order_item_id) AS BIGINT) AS order_lines
FROM l GROUP BY order_id HAVING count(DISTINCT shipment_id) > 1
