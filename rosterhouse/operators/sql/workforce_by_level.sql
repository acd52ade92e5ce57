-- workforce_by_level: expected result, in DuckDB SQL over the source tables.
{published_mart}
SELECT job_level_name, l.position, count(*) AS headcount
FROM fx LEFT JOIN (SELECT DISTINCT code, position FROM hr_reference_codes WHERE list_name = 'job_level') l
  ON fx.job_level_name = l.code
GROUP BY job_level_name, l.position ORDER BY l.position NULLS LAST, job_level_name
