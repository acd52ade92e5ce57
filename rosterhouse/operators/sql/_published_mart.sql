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
distinct_raw AS (SELECT DISTINCT * FROM employee_records),
versions AS (
  SELECT employee_id, count(*) AS versions FROM distinct_raw
  WHERE employee_id IS NOT NULL GROUP BY employee_id
),
src AS (
  SELECT d.*, v.versions FROM distinct_raw d LEFT JOIN versions v ON d.employee_id = v.employee_id
),
step1 AS (
  SELECT r.*,
         CASE WHEN r.experience_years < 0 THEN 0 ELSE r.experience_years END AS exp_fixed,
         r.experience_years < 0 AS f_exp,
         CASE WHEN r.salary <= 0 THEN coalesce(g.group_median, (SELECT global_median FROM global_median))
              ELSE CAST(r.salary AS DOUBLE) END AS salary_fixed,
         r.salary <= 0 AS f_salary,
         m.mode_rating
  FROM src r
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
         status, work_mode, country, city, job_level,
         versions, employee_id AS raw_employee_id, full_name AS raw_full_name, department AS raw_department, job_title AS raw_job_title, step2.hire_date AS raw_hire_date, performance_rating AS raw_performance_rating, experience_years AS raw_experience_years, status AS raw_status, work_mode AS raw_work_mode, salary AS raw_salary, year AS raw_year, country AS raw_country, city AS raw_city, age AS raw_age, job_level AS raw_job_level
  FROM step2
),
scores AS (
  SELECT DISTINCT code, score FROM hr_reference_codes WHERE list_name = 'performance_rating'
),
classified AS (
  SELECT c.*, s.score AS rating_score,
    CASE WHEN c.employee_id IS NULL THEN 'null_id'
         WHEN coalesce(c.versions, 1) > 1 THEN 'conflicting_id'
         WHEN c.department IS NULL OR c.job_level IS NULL OR c.country IS NULL OR c.city IS NULL
           OR c.performance_rating IS NULL OR c.status IS NULL OR c.work_mode IS NULL
           OR c.hire_date IS NULL OR c.salary IS NULL OR c.age IS NULL
           OR c.experience_years IS NULL OR c.tenure_years IS NULL THEN 'null_value'
         WHEN s.score IS NULL THEN 'unknown_rating'
         WHEN length(c.employee_id) > 20 OR length(c.status) > 20 OR length(c.work_mode) > 20
           OR length(c.job_level) > 50 OR length(c.performance_rating) > 50
           OR length(c.department) > 100 OR length(c.country) > 100 OR length(c.city) > 100
           THEN 'too_long'
    END AS reason
  FROM clean c LEFT JOIN scores s ON c.performance_rating = s.code
),
pub AS (SELECT * FROM classified WHERE reason IS NULL),
dim_department AS (
  SELECT CAST(row_number() OVER (ORDER BY department) AS INTEGER) AS department_key,
         department AS department_name
  FROM (SELECT DISTINCT department FROM pub)
),
dim_job_level AS (
  SELECT CAST(row_number() OVER (ORDER BY job_level) AS INTEGER) AS job_level_key,
         job_level AS job_level_name
  FROM (SELECT DISTINCT job_level FROM pub)
),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY country, city) AS INTEGER) AS location_key, country, city
  FROM (SELECT DISTINCT country, city FROM pub)
),
dim_performance_rating AS (
  SELECT CAST(row_number() OVER (ORDER BY performance_rating) AS INTEGER) AS performance_rating_key,
         performance_rating, CAST(rating_score AS SMALLINT) AS rating_score
  FROM (SELECT DISTINCT performance_rating, rating_score FROM pub)
),
dim_status AS (
  SELECT CAST(row_number() OVER (ORDER BY status) AS INTEGER) AS status_key, status AS status_name
  FROM (SELECT DISTINCT status FROM pub)
),
dim_work_mode AS (
  SELECT CAST(row_number() OVER (ORDER BY work_mode) AS INTEGER) AS work_mode_key,
         work_mode AS work_mode_name
  FROM (SELECT DISTINCT work_mode FROM pub)
),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(hire_date) AS TIMESTAMP), CAST(max(hire_date) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM pub HAVING count(*) > 0
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
         CAST(month(d) AS SMALLINT) AS month, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM days
),
fact_employee AS (
  SELECT p.employee_id, dd.department_key, dj.job_level_key, dl.location_key,
         CAST(strftime(p.hire_date, '%Y%m%d') AS INTEGER) AS hire_date_key,
         dr.performance_rating_key, ds.status_key, dw.work_mode_key,
         CAST(round(CAST(CAST(p.salary AS VARCHAR) AS DECIMAL(18,3)), 2) AS DECIMAL(10,2)) AS salary,
         p.age, p.experience_years, p.tenure_years
  FROM pub p
  JOIN dim_department dd ON p.department = dd.department_name
  JOIN dim_job_level dj ON p.job_level = dj.job_level_name
  JOIN dim_location dl ON p.country = dl.country AND p.city = dl.city
  JOIN dim_performance_rating dr ON p.performance_rating = dr.performance_rating
  JOIN dim_status ds ON p.status = ds.status_name
  JOIN dim_work_mode dw ON p.work_mode = dw.work_mode_name
),
fx AS (
  SELECT f.*, dd.department_name, dj.job_level_name, dl.country, dl.city, dr.performance_rating,
         dr.rating_score, ds.status_name, dw.work_mode_name, dt.year, dt.quarter, dt.month
  FROM fact_employee f
  JOIN dim_department dd USING (department_key)
  JOIN dim_job_level dj USING (job_level_key)
  JOIN dim_location dl USING (location_key)
  JOIN dim_performance_rating dr USING (performance_rating_key)
  JOIN dim_status ds USING (status_key)
  JOIN dim_work_mode dw USING (work_mode_key)
  JOIN dim_date dt ON f.hire_date_key = dt.date_key
)
