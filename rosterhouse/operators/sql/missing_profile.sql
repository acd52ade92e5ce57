-- missing_profile: expected result, in DuckDB SQL over the source tables.
SELECT column_name, missing_pct FROM (
  SELECT 'employee_id' AS column_name, 0 AS ord, count(*) FILTER (WHERE employee_id IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'full_name' AS column_name, 1 AS ord, count(*) FILTER (WHERE full_name IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'department' AS column_name, 2 AS ord, count(*) FILTER (WHERE department IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'job_title' AS column_name, 3 AS ord, count(*) FILTER (WHERE job_title IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'hire_date' AS column_name, 4 AS ord, count(*) FILTER (WHERE hire_date IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'performance_rating' AS column_name, 5 AS ord, count(*) FILTER (WHERE performance_rating IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'experience_years' AS column_name, 6 AS ord, count(*) FILTER (WHERE experience_years IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'status' AS column_name, 7 AS ord, count(*) FILTER (WHERE status IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'work_mode' AS column_name, 8 AS ord, count(*) FILTER (WHERE work_mode IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'salary' AS column_name, 9 AS ord, count(*) FILTER (WHERE salary IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'year' AS column_name, 10 AS ord, count(*) FILTER (WHERE year IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'country' AS column_name, 11 AS ord, count(*) FILTER (WHERE country IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'city' AS column_name, 12 AS ord, count(*) FILTER (WHERE city IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'age' AS column_name, 13 AS ord, count(*) FILTER (WHERE age IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
UNION ALL
  SELECT 'job_level' AS column_name, 14 AS ord, count(*) FILTER (WHERE job_level IS NULL) * 100.0 / count(*) AS missing_pct FROM employee_records
) WHERE missing_pct > 0 ORDER BY missing_pct DESC, ord
