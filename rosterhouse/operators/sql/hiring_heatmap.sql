-- hiring_heatmap: expected result, in DuckDB SQL over the source tables.
WITH h AS (
  SELECT CAST(year(CAST(hire_date AS DATE)) AS INTEGER) AS hire_year,
         CAST(month(CAST(hire_date AS DATE)) AS INTEGER) AS month
  FROM employee_records WHERE hire_date IS NOT NULL
), years AS (SELECT DISTINCT hire_year FROM h),
grid AS (SELECT hire_year, CAST(m AS INTEGER) AS month FROM years, range(1, 13) t(m))
SELECT g.hire_year, g.month, CAST(count(h.hire_year) AS BIGINT) AS hires
FROM grid g LEFT JOIN h ON g.hire_year = h.hire_year AND g.month = h.month
GROUP BY g.hire_year, g.month ORDER BY 1, 2
