-- raw_preview: expected result, in DuckDB SQL over the source tables.
SELECT employee_id, full_name, department, job_title, hire_date, performance_rating, experience_years, status, work_mode, salary, year, country, city, age, job_level FROM employee_records
ORDER BY employee_id ASC NULLS LAST, full_name ASC NULLS LAST, department ASC NULLS LAST, job_title ASC NULLS LAST, hire_date ASC NULLS LAST, performance_rating ASC NULLS LAST, experience_years ASC NULLS LAST, status ASC NULLS LAST, work_mode ASC NULLS LAST, salary ASC NULLS LAST, year ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST, age ASC NULLS LAST, job_level ASC NULLS LAST LIMIT 3
