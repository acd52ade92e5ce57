-- raw_quantiles: expected result, in DuckDB SQL over the source tables.
WITH t AS (SELECT CAST(round((DATE '2026-12-31' - CAST(hire_date AS DATE)) / 365.25, 1) AS DOUBLE) AS tenure FROM employee_records WHERE hire_date IS NOT NULL)
SELECT (SELECT quantile_cont(age::DOUBLE, 0.5) FROM employee_records) AS median_age,
       (SELECT quantile_cont(tenure, 0.25) FROM t WHERE tenure >= 0) AS tenure_q1,
       (SELECT quantile_cont(tenure, 0.5) FROM t WHERE tenure >= 0) AS tenure_median,
       (SELECT quantile_cont(tenure, 0.75) FROM t WHERE tenure >= 0) AS tenure_q3,
       (SELECT quantile_cont(salary::DOUBLE, 0.5) FROM employee_records WHERE salary > 0) AS median_valid_salary
