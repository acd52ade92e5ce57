-- workforce_by_location: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT country, city, count(*) AS headcount FROM fx GROUP BY country, city ORDER BY country, city
