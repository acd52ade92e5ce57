-- salary_by_department: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT department_name, count(*) AS headcount, sum(salary)::DOUBLE / count(*) AS avg_salary,
       CAST(rank() OVER (ORDER BY sum(salary)::DOUBLE / count(*) DESC) AS INTEGER) AS salary_rank
FROM fx GROUP BY department_name ORDER BY salary_rank, department_name
