-- Cities that one edit turns into a city with 20 times the rows, followed to the city that was meant.
WITH RECURSIVE cleaned AS (
SQL_CLEAN_EXPORT
), cities AS (SELECT customer_city AS city, count(*) AS n FROM cleaned WHERE customer_city IS NOT NULL GROUP BY 1),
best AS (SELECT a.city, arg_min(b.city, (-b.n, b.city)) AS meant FROM cities a JOIN cities b
   ON length(a.city) >= 5 AND b.n >= 20 * a.n AND damerau_levenshtein(a.city, b.city) = 1 GROUP BY 1),
steps AS (SELECT city, city AS goal FROM cities UNION ALL SELECT s.city, b.meant FROM steps s JOIN best b ON b.city = s.goal),
final AS (SELECT s.city, s.goal, c.n FROM steps s JOIN cities c ON c.city = s.city WHERE s.goal NOT IN (SELECT city FROM best))
SELECT city AS customer_city, n AS row_count, goal AS corrected_city, CAST(sum(n) OVER (PARTITION BY goal) AS BIGINT) AS corrected_rows FROM final
