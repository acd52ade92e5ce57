-- raw_key_findings: expected result, in DuckDB SQL over the source tables.
WITH a AS (
  SELECT count(*)::DOUBLE AS total, count(DISTINCT employee_id)::DOUBLE AS ids,
         count(DISTINCT department)::DOUBLE AS depts, count(DISTINCT job_level)::DOUBLE AS levels,
         (count(*) FILTER (WHERE salary <= 0))::DOUBLE AS neg,
         (count(*) FILTER (WHERE age < experience_years + 22))::DOUBLE AS agev,
         (count(*) FILTER (WHERE performance_rating IS NULL))::DOUBLE AS miss,
         (SELECT quantile_cont(salary::DOUBLE, 0.5) FROM employee_records WHERE salary > 0) AS med
  FROM employee_records)
SELECT 'Total Records' AS metric, total AS value, NULL::DOUBLE AS pct FROM a UNION ALL
SELECT 'Unique Employees', ids, NULL FROM a UNION ALL
SELECT 'Departments', depts, NULL FROM a UNION ALL
SELECT 'Job Levels', levels, NULL FROM a UNION ALL
SELECT 'Median Salary (valid)', med, NULL FROM a UNION ALL
SELECT 'Negative Salaries', neg, neg * 100.0 / total FROM a UNION ALL
SELECT 'Age/Exp Violations', agev, agev * 100.0 / total FROM a UNION ALL
SELECT 'Missing Performance_Rating', miss, miss * 100.0 / total FROM a
