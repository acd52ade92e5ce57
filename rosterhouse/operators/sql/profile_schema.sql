-- profile_schema: expected result, in DuckDB SQL over the source tables.
SELECT 1 AS position, 'employee_id' AS column_name, 'string' AS data_type, count(employee_id) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 2 AS position, 'full_name' AS column_name, 'string' AS data_type, count(full_name) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 3 AS position, 'department' AS column_name, 'string' AS data_type, count(department) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 4 AS position, 'job_title' AS column_name, 'string' AS data_type, count(job_title) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 5 AS position, 'hire_date' AS column_name, 'string' AS data_type, count(hire_date) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 6 AS position, 'performance_rating' AS column_name, 'string' AS data_type, count(performance_rating) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 7 AS position, 'experience_years' AS column_name, 'int' AS data_type, count(experience_years) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 8 AS position, 'status' AS column_name, 'string' AS data_type, count(status) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 9 AS position, 'work_mode' AS column_name, 'string' AS data_type, count(work_mode) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 10 AS position, 'salary' AS column_name, 'decimal(10,2)' AS data_type, count(salary) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 11 AS position, 'year' AS column_name, 'int' AS data_type, count(year) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 12 AS position, 'country' AS column_name, 'string' AS data_type, count(country) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 13 AS position, 'city' AS column_name, 'string' AS data_type, count(city) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 14 AS position, 'age' AS column_name, 'int' AS data_type, count(age) AS non_null, count(*) AS rows FROM employee_records
UNION ALL
SELECT 15 AS position, 'job_level' AS column_name, 'string' AS data_type, count(job_level) AS non_null, count(*) AS rows FROM employee_records
