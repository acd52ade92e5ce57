-- rating_imputation_audit: expected result, in DuckDB SQL over the source tables.
WITH pos AS (
  SELECT department, job_level, CAST(salary AS DOUBLE) AS s FROM employee_records WHERE salary > 0
), group_median AS (
  SELECT department, job_level, quantile_cont(s, 0.5) AS group_median, count(*) AS valid_rows
  FROM pos WHERE department IS NOT NULL AND job_level IS NOT NULL
  GROUP BY department, job_level
), global_median AS (
  SELECT quantile_cont(s, 0.5) AS global_median FROM pos
), rating_counts AS (
  SELECT department, performance_rating, count(*) AS n FROM employee_records
  WHERE department IS NOT NULL AND performance_rating IS NOT NULL
  GROUP BY department, performance_rating
), dept_mode AS (
  SELECT department, performance_rating AS mode_rating, n AS mode_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY department ORDER BY n DESC, performance_rating) AS rn
    FROM rating_counts) WHERE rn = 1
),
miss AS (SELECT department, count(*) AS missing_rows FROM employee_records
         WHERE performance_rating IS NULL GROUP BY department)
SELECT miss.department, miss.missing_rows, m.mode_rating, m.mode_rows
FROM miss LEFT JOIN dept_mode m ON miss.department = m.department
ORDER BY miss.department NULLS FIRST
