-- level_pyramid: expected result, in DuckDB SQL over the source tables.
WITH c AS (SELECT job_level, count(*) AS n FROM employee_records GROUP BY job_level),
t AS (SELECT sum(n) AS total FROM c)
SELECT l.code AS job_level, l.position, CAST(c.n AS BIGINT) AS headcount,
       round_even(c.n * 100.0 / (SELECT total FROM t), 1) AS pct
FROM (SELECT DISTINCT code, position FROM hr_reference_codes WHERE list_name = 'job_level') l
LEFT JOIN c ON c.job_level = l.code ORDER BY l.position
