-- high_performers: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT employee_id, department_name, job_level_name, performance_rating, salary
FROM fx WHERE rating_score >= 4 ORDER BY employee_id
