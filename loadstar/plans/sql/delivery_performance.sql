-- Shipments, arrivals, on-time arrivals and cost per ship year and carrier.
WITH
SQL__SPLIT_TABLES
, g AS (SELECT CAST(year(ship_date) AS INTEGER) AS ship_year, carrier_id, count(*) AS n,
          count(*) FILTER (WHERE actual_delivery_date IS NOT NULL) AS arrived,
          count(*) FILTER (WHERE actual_delivery_date <= expected_delivery_date) AS on_time,
          sum(shipping_cost) AS cost
   FROM x_shipments GROUP BY 1, 2)
SELECT g.ship_year, g.carrier_id, c.carrier_name, CAST(n AS BIGINT) AS shipments, CAST(arrived AS BIGINT) AS arrived,
       CAST(on_time AS BIGINT) AS on_time,
       CAST(((20000 * on_time + arrived) // (2 * NULLIF(arrived, 0))) * 0.01 AS DECIMAL(10,2)) AS on_time_pct,
       CAST(cost AS DECIMAL(22,2)) AS total_cost
FROM g LEFT JOIN x_carriers c ON c.carrier_id = g.carrier_id
