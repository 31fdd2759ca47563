-- Members per income bracket.
SELECT income_bucket, CAST(count(*) AS BIGINT) AS customer_count FROM (
SQL_INCOME_BUCKETS
) GROUP BY income_bucket ORDER BY income_bucket NULLS LAST
