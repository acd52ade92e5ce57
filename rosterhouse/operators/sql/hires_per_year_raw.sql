-- hires_per_year_raw: expected result, in DuckDB SQL over the source tables.
SELECT CAST(year(CAST(hire_date AS DATE)) AS INTEGER) AS hire_year, count(*) AS hires
FROM employee_records WHERE hire_date IS NOT NULL GROUP BY 1 ORDER BY 1
