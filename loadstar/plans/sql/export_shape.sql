-- Rows and export columns of the raw export.
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(29 AS INTEGER) AS column_count FROM export_lines
