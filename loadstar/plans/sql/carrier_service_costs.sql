-- Shipments, cost and transit time per carrier and service level.
WITH
SQL__SPLIT_TABLES
, g AS (SELECT carrier_id, service_level, count(*) AS n, sum(shipping_cost) AS cost, count(shipping_cost) AS k,
          avg(actual_delivery_date - ship_date) AS transit
   FROM x_shipments GROUP BY 1, 2)
SELECT carrier_id, service_level, CAST(n AS BIGINT) AS shipments, CAST(cost AS DECIMAL(22,2)) AS total_cost,
       CAST(sign(cost) * ((CAST(200 * abs(cost) AS BIGINT) + k) // (2 * NULLIF(k, 0))) * 0.01 AS DECIMAL(14,2)) AS avg_cost,
       CAST(transit AS DOUBLE) AS avg_transit_days
FROM g
