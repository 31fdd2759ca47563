-- Rejected rows per table and reason.
WITH r AS (
SQL_CASCADE_QUARANTINE
)
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS rejected_rows FROM (SELECT table_name, unnest(reasons) AS reason FROM r) GROUP BY 1, 2
