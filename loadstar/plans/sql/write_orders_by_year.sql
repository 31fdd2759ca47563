-- Orders per year partition (2024, 2025, 2026, default for other years and null dates).
WITH
SQL__SPLIT_TABLES
, p AS (SELECT CASE WHEN year(order_date) IN (2024, 2025, 2026) THEN CAST(year(order_date) AS VARCHAR) ELSE 'default' END AS partition_name
        FROM x_orders)
SELECT d.partition_name, CAST(count(p.partition_name) AS BIGINT) AS row_count
FROM (VALUES ('2024'), ('2025'), ('2026'), ('default')) AS d(partition_name)
LEFT JOIN p ON p.partition_name = d.partition_name GROUP BY 1
