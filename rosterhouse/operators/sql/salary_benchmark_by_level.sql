-- salary_benchmark_by_level: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT job_level_name, count(*) AS headcount, sum(salary)::DOUBLE / count(*) AS avg_salary,
       quantile_cont(salary::DOUBLE, 0.25) AS q1, quantile_cont(salary::DOUBLE, 0.5) AS median,
       quantile_cont(salary::DOUBLE, 0.75) AS q3 FROM fx GROUP BY job_level_name ORDER BY job_level_name
