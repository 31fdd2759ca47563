-- Orders placed from 2025-01-01 up to but excluding 2026-01-01.
WITH
SQL__SPLIT_TABLES
SELECT * FROM x_orders WHERE order_date >= DATE '2025-01-01' AND order_date < DATE '2026-01-01' ORDER BY order_id
