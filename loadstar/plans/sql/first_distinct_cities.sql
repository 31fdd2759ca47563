-- The first twenty distinct raw city spellings by first appearance.
WITH t AS (
SQL_READ_EXPORT_TYPED
), f AS (SELECT customer_city, min(source_row) AS first_source_row FROM t GROUP BY customer_city)
SELECT CAST(row_number() OVER (ORDER BY first_source_row) AS INTEGER) AS position, customer_city, first_source_row
FROM f ORDER BY first_source_row LIMIT 20
