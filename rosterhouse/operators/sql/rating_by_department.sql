-- rating_by_department: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT department_name, count(*) AS headcount, avg(rating_score)::DOUBLE AS avg_rating_score
FROM fx GROUP BY department_name ORDER BY department_name
