-- Members per age band.
SELECT age_group, CAST(count(*) AS BIGINT) AS customer_count FROM (
SQL_AGE_GROUPS
) GROUP BY age_group ORDER BY age_group COLLATE "C" NULLS LAST
