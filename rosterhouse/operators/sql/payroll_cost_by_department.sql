-- payroll_cost_by_department: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT department_name, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary,
       sum(salary)::DOUBLE * 100.0 / sum(sum(salary)::DOUBLE) OVER () AS share_pct
FROM fx GROUP BY department_name ORDER BY department_name
