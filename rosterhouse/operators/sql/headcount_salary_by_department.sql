-- headcount_salary_by_department: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT department_name, count(*) AS headcount,
       sum(salary)::DOUBLE / count(*) AS avg_salary FROM fx GROUP BY department_name ORDER BY department_name
