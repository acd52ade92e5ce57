-- salary_imputation_audit: expected result, in DuckDB SQL over the source tables.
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
grp AS (
  SELECT department, job_level, count(*) FILTER (WHERE salary <= 0) AS imputed_rows,
         count(*) FILTER (WHERE salary > 0) AS valid_rows
  FROM employee_records GROUP BY department, job_level HAVING count(*) FILTER (WHERE salary <= 0) > 0)
SELECT grp.department, grp.job_level, grp.imputed_rows, grp.valid_rows,
       coalesce(gm.group_median, (SELECT global_median FROM global_median)) AS median_used,
       CASE WHEN gm.group_median IS NOT NULL THEN 'group' ELSE 'global' END AS source
FROM grp LEFT JOIN group_median gm ON grp.department = gm.department AND grp.job_level = gm.job_level
ORDER BY grp.department NULLS FIRST, grp.job_level NULLS FIRST
