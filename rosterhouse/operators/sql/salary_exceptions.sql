-- salary_exceptions: expected result, in DuckDB SQL over the source tables.
SELECT employee_id, full_name, department, job_title, hire_date, performance_rating, experience_years, status, work_mode, salary, year, country, city, age, job_level FROM employee_records WHERE salary <= 0
