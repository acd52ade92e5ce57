-- department_headcount_raw: expected result, in DuckDB SQL over the source tables.
SELECT department, count(*) AS headcount FROM employee_records
WHERE department IS NOT NULL GROUP BY department ORDER BY headcount, department
