-- rating_mix_by_department: expected result, in DuckDB SQL over the source tables.
WITH l AS (SELECT DISTINCT code FROM hr_reference_codes WHERE list_name = 'performance_rating'),
r AS (SELECT department, performance_rating FROM employee_records
      WHERE department IS NOT NULL AND performance_rating IN (SELECT code FROM l)),
d AS (SELECT DISTINCT department FROM r),
g AS (SELECT d.department, l.code AS performance_rating FROM d, l),
c AS (SELECT g.department, g.performance_rating, count(r.department) AS n
      FROM g LEFT JOIN r ON g.department = r.department AND g.performance_rating = r.performance_rating
      GROUP BY g.department, g.performance_rating)
SELECT department, performance_rating, CAST(n AS BIGINT) AS count,
       n * 100.0 / sum(n) OVER (PARTITION BY department) AS pct
FROM c ORDER BY department, performance_rating
