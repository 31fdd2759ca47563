-- Members still aged 118, before and after clearing.
SELECT 'raw' AS stage, CAST(count(*) FILTER (WHERE age = 118) AS BIGINT) AS should_be_zero FROM members
UNION ALL
SELECT 'cleared', CAST(count(*) FILTER (WHERE NULLIF(age, 118) = 118) AS BIGINT) FROM members
