-- clean_constraint_violations: expected result, in DuckDB SQL over the source tables.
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
step1 AS (
  SELECT r.*,
         CASE WHEN r.experience_years < 0 THEN 0 ELSE r.experience_years END AS exp_fixed,
         r.experience_years < 0 AS f_exp,
         CASE WHEN r.salary <= 0 THEN coalesce(g.group_median, (SELECT global_median FROM global_median))
              ELSE CAST(r.salary AS DOUBLE) END AS salary_fixed,
         r.salary <= 0 AS f_salary,
         m.mode_rating
  FROM employee_records r
  LEFT JOIN group_median g ON r.department = g.department AND r.job_level = g.job_level
  LEFT JOIN dept_mode m ON r.department = m.department
), step2 AS (
  SELECT *,
         CASE WHEN age < exp_fixed + 22 THEN exp_fixed + 22 ELSE age END AS age_fixed,
         age < exp_fixed + 22 AS f_age,
         performance_rating IS NULL AS f_rating,
         coalesce(performance_rating, mode_rating) AS rating_fixed,
         CAST(hire_date AS DATE) AS hire_day
  FROM step1
), clean AS (
  SELECT employee_id, full_name, department, job_title,
         hire_day AS hire_date,
         CAST(year(hire_day) AS INTEGER) AS hire_year,
         rating_fixed AS performance_rating,
         exp_fixed AS experience_years,
         age_fixed AS age,
         salary_fixed AS salary,
         f_exp AS was_exp_corrected, f_salary AS was_salary_corrected,
         f_age AS was_age_corrected, f_rating AS was_rating_imputed,
         (f_exp OR f_salary OR f_age OR f_rating) AS was_corrected,
         CAST(CAST(f_exp AS INTEGER) + CAST(f_salary AS INTEGER) + CAST(f_age AS INTEGER)
              + CAST(f_rating AS INTEGER) AS INTEGER) AS correction_count,
         CAST(round((DATE '2026-12-31' - hire_day) / 365.25, 1) AS DECIMAL(5,1)) AS tenure_years,
         status, work_mode, country, city, job_level
  FROM step2
),
per_id AS (SELECT employee_id, count(*) AS n,
                  count(*) FILTER (WHERE salary <= 0) AS s,
                  count(*) FILTER (WHERE age < experience_years + 22) AS a
           FROM clean GROUP BY employee_id)
SELECT * FROM (
  SELECT 'employee_id not null' AS rule, employee_id, n AS rows FROM per_id WHERE employee_id IS NULL
  UNION ALL SELECT 'employee_id unique', employee_id, n FROM per_id WHERE employee_id IS NOT NULL AND n >= 2
  UNION ALL SELECT 'chk_salary_positive', employee_id, s FROM per_id WHERE s > 0
  UNION ALL SELECT 'chk_age_experience', employee_id, a FROM per_id WHERE a > 0
) ORDER BY rule, employee_id NULLS FIRST
