-- Members with the age marker cleared and income and age labels.
SELECT i.customer_id, a.age, i.income, i.income_bucket, a.age_group
FROM (
SQL_INCOME_BUCKETS
) i JOIN (
SQL_AGE_GROUPS
) a ON a.customer_id = i.customer_id
