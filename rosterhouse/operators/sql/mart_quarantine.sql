-- mart_quarantine: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT raw_employee_id AS employee_id, raw_full_name AS full_name, raw_department AS department, raw_job_title AS job_title, raw_hire_date AS hire_date, raw_performance_rating AS performance_rating, raw_experience_years AS experience_years, raw_status AS status, raw_work_mode AS work_mode, raw_salary AS salary, raw_year AS year, raw_country AS country, raw_city AS city, raw_age AS age, raw_job_level AS job_level, reason FROM classified WHERE reason IS NOT NULL
