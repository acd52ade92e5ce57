-- age_violations_by_department: expected result, in DuckDB SQL over the source tables.
WITH v AS (SELECT department FROM employee_records WHERE age < experience_years + 22)
SELECT department, count(*) AS violations, (SELECT count(*) FROM v) AS total_violations
FROM v WHERE department IS NOT NULL GROUP BY department ORDER BY violations DESC, department
